WITH RECURSIVE bought AS (
    SELECT id_cliente, produto, bool_or(fraud IS TRUE) AS fraud
    FROM lines LEFT JOIN outcomes USING (id_pedido)
    WHERE id_cliente IS NOT NULL AND produto IS NOT NULL GROUP BY ALL
), customers AS (
    SELECT id_cliente, 'c' || id_cliente AS node, bool_or(fraud) AS flagged FROM bought GROUP BY id_cliente
), edges AS (
    SELECT a, b, count(*) OVER (PARTITION BY a) AS degree,
           CASE WHEN flagged THEN 1 / (SELECT count(*) FROM customers WHERE flagged) ELSE 0 END AS start_of_b
    FROM (SELECT 'c' || id_cliente AS a, 'p' || produto AS b FROM bought
          UNION ALL SELECT 'p' || produto, 'c' || id_cliente FROM bought)
    LEFT JOIN customers ON node = b
), walk(step, node, risk) AS (
    SELECT DISTINCT 0, b, start_of_b FROM edges
    UNION ALL
    SELECT step + 1, b, 0.15 * start_of_b + 0.85 * sum(risk / degree)
    FROM walk JOIN edges ON a = node WHERE step < 10 GROUP BY step, b, start_of_b
)
SELECT id_cliente, flagged, risk FROM customers JOIN walk USING (node) WHERE step = 10
