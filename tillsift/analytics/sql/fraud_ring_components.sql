WITH RECURSIVE visits AS (
    SELECT DISTINCT id_cliente, produto, uf, date_trunc('hour', created_at) AS clock_hour
    FROM lines JOIN outcomes USING (id_pedido) WHERE fraud
), links AS (
    SELECT DISTINCT x.id_cliente AS a, y.id_cliente AS b
    FROM visits AS x JOIN visits AS y USING (produto, uf, clock_hour) WHERE a <> b
), reach(a, b) AS (
    SELECT a, a FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS id_cliente, min(b) AS ring_id, count(*) AS ring_size FROM reach GROUP BY a
