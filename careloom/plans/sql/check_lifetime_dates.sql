-- uses: lifetime_rows as model_rows, cells, lifetime_dates
SELECT * EXCLUDE (violated) FROM lifetime_dates WHERE violated
