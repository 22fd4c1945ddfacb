WITH members AS (
    SELECT nds_ds, unnest(codes) AS code FROM ds_orders
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY code) / n_all AS share
    FROM members, (SELECT count(DISTINCT nds_ds) AS n_all FROM members)
), combinations AS (
    SELECT [a.code, b.code] AS articles, a.n_all, a.share * b.share AS expected
    FROM shares a JOIN shares b ON a.nds_ds = b.nds_ds AND a.code < b.code
    UNION ALL
    SELECT [a.code, b.code, c.code], a.n_all, a.share * b.share * c.share
    FROM shares a JOIN shares b ON a.nds_ds = b.nds_ds AND a.code < b.code
    JOIN shares c ON b.nds_ds = c.nds_ds AND b.code < c.code
)
SELECT articles, count(*) AS n_orders, count(*) / n_all / expected AS lift
FROM combinations
GROUP BY articles, n_all, expected
HAVING count(*) >= 5 AND count(*) * 500 >= n_all
