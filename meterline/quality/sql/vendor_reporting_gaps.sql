WITH pickups AS (
    SELECT DISTINCT vendorID, date_trunc('second', lpepPickupDatetime) AS gap_start
    FROM green_trips
    WHERE vendorID IS NOT NULL AND year(lpepPickupDatetime) = puYear AND month(lpepPickupDatetime) = puMonth
), gaps AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY vendorID ORDER BY gap_start) AS gap_end,
           date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM pickups
)
SELECT vendorID,
       row_number() OVER (PARTITION BY vendorID ORDER BY gap_seconds DESC, gap_start)::INTEGER AS gap_rank,
       gap_start, gap_end, gap_seconds
FROM gaps
WHERE gap_end IS NOT NULL
QUALIFY gap_rank <= 10
