-- Rows of `ticks` with their mean over the last 60 seconds, in event-time order.
WITH summed AS (
    SELECT *, coalesce(sum(units) OVER earlier, 0) + sum(units) OVER same_time AS total,
        count(*) OVER earlier + count(*) OVER same_time AS members
    FROM ticks
    WINDOW same_time AS (PARTITION BY coin, event_time ORDER BY id), earlier AS (
        PARTITION BY coin ORDER BY epoch_us(event_time) RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING
    )
)
FROM {{rounded_signals}}
