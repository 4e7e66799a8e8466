SELECT time_bucket(INTERVAL 5 MINUTE, received_at AT TIME ZONE 'UTC') AS window_start,
    coalesce(reject_reason, 'valid') AS outcome, count(*) AS messages, min(seq) AS first_seq,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM tick_messages JOIN {{validate_ticks}} USING (seq)
GROUP BY window_start, outcome
