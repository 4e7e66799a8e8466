-- Rows of `ticks` with the mean of the queue that a consumer holds when it takes them in id order.
WITH clocked AS (
    SELECT *, max(epoch_us(event_time)) OVER (PARTITION BY coin ORDER BY id) AS clock FROM ticks
), summed AS (
    SELECT *, coalesce(sum(units) OVER earlier, 0) + sum(units) OVER same_clock AS total,
        count(*) OVER earlier + count(*) OVER same_clock AS members
    FROM clocked
    WINDOW same_clock AS (PARTITION BY coin, clock ORDER BY id),
        earlier AS (PARTITION BY coin ORDER BY clock RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING)
)
FROM {{rounded_signals}}
