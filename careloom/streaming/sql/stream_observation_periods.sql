SELECT patient, min(start_ts)::DATE AS period_start, max(coalesce(stop_ts, start_ts))::DATE AS period_end,
       count(*) AS encounter_count, max(received_on) AS last_received_on
FROM encounters
WHERE patient IN (SELECT id FROM patients)
GROUP BY ALL
