-- uses: obs
WITH d AS (SELECT DISTINCT stn, dt FROM obs),
h AS (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS hh FROM range(24)),
seen AS (SELECT DISTINCT stn, dt, substr(tm, 9, 2) AS hh FROM obs)
SELECT d.stn, d.dt, d.dt || h.hh || '00' AS tm
FROM d, h
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.stn = d.stn AND s.dt = d.dt AND s.hh = h.hh)
