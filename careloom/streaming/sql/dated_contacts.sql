-- uses: all_contacts
FROM all_contacts WHERE start_date IS NOT NULL
