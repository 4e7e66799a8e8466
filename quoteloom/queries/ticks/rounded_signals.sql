-- The mean and the deviation, in exact whole numbers, for rows of `summed` with units, total and members.
SELECT *, if(members >= 2, sign(total) * ((2 * abs(total) + members) // (2 * members)), NULL) AS mean_units,
    try_cast(mean_units::DECIMAL(31, 0) * 0.000001 AS DECIMAL(18, 6)) AS vwap_1min,
    units - mean_units AS apart,
    sign(apart) * sign(mean_units)
        * ((2000000 * abs(apart) + abs(mean_units)) // nullif(2 * abs(mean_units), 0)) AS pct_units,
    try_cast(pct_units::DECIMAL(33, 0) * 0.0001 AS DECIMAL(10, 4)) AS pct_from_vwap
FROM summed
