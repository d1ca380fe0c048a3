-- Each document's tokens, fill-in-the-middle form and cuts, with digests of its rearranged and its own text.
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS tokens,
           list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT) AS h
    FROM documents
),
cut AS (
    SELECT *, len(tokens) AS n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
),
pieces AS (
    SELECT *, coalesce(array_to_string(tokens[1:low], ''), '') AS prefix,
           coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(tokens[high + 1:], ''), '') AS suffix
    FROM cut
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM pieces
