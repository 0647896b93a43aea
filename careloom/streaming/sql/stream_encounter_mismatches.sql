SELECT encounter, o.patient, o.code, observation_ts, start_ts::DATE AS start_date,
       coalesce(stop_ts, start_ts)::DATE AS end_date
FROM observations AS o JOIN encounters AS e ON id = encounter
WHERE abs(o.received_on - e.received_on) <= 400
  AND (start_date - observation_ts::DATE > 7 OR observation_ts::DATE - end_date > 7)
