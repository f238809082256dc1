WITH RECURSIVE {events},
{funnel1},
c AS (SELECT ds, step, count(*) AS n FROM (SELECT ds, unnest(range(1, depth + 1)) AS step FROM fd WHERE depth >= 1)
      GROUP BY ds, step)
SELECT p.ds, CAST(p.step + 1 AS INTEGER) AS step, coalesce(c.n, 0) AS reached, p.n AS previous,
       coalesce(c.n, 0) / p.n AS rate
FROM c p LEFT JOIN c ON c.ds = p.ds AND c.step = p.step + 1, st
WHERE p.step < len(st.steps)
