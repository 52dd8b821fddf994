WITH spellings AS (
    SELECT produto, trim(regexp_replace(nfc_normalize(upper(produto)), '[ ;]+', ' ', 'g'), ' ') AS clean_name,
           count(*) AS line_count
    FROM pedidos WHERE produto IS NOT NULL GROUP BY produto
), weights AS (
    SELECT clean_name AS candidate, sum(line_count) AS weight FROM spellings GROUP BY 1
), resolved AS (
    SELECT produto, clean_name, candidate AS catalog_name, line_count
    FROM spellings JOIN weights ON starts_with(clean_name || ' ', candidate || ' ')
    QUALIFY row_number() OVER (PARTITION BY produto ORDER BY weight DESC, length(candidate)) = 1
)
SELECT *, (sum(line_count) OVER (PARTITION BY catalog_name))::BIGINT AS catalog_lines FROM resolved
