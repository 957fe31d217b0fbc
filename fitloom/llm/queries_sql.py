"""DuckDB reference implementations of the predefined queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
    WITH hashed AS (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, text_sha256
    FROM hashed
    WINDOW copies AS (PARTITION BY text_sha256)
"""

WORDS_OUTSIDE_REPEATED_WINDOWS = r"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS content
        FROM places
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ),
    judged AS (
        SELECT *, content IS NOT NULL AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
        FROM windows
    ),
    covered AS (SELECT *, max(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM docs LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

SOURCE_DIVERGENCES = rf"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents
    ),
    uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
    sources AS (SELECT DISTINCT lang, source FROM docs),
    kept AS (SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
    counts AS (
        SELECT lang, source, term, in_lang, count(doc) AS in_source
        FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
        GROUP BY ALL
    ),
    shares AS (
        SELECT *, 1 + 1000000000 * (in_source + 2) // sum(in_source + 2) OVER own AS p,
                  1 + 1000000000 * (in_lang + 2) // sum(in_lang + 2) OVER own AS q
        FROM counts
        WINDOW own AS (PARTITION BY lang, source)
    ),
    items AS (
        SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
               coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
        FROM sources one
        JOIN sources other ON other.lang = one.lang AND other.source <> one.source
        LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
        LEFT JOIN shares b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
        GROUP BY ALL
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE in_source > 0 AND p > q
    )
    SELECT lang, source, part, item, value::BIGINT AS value,
           (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
    FROM items
    QUALIFY part = 'pair' OR rank <= 10
"""

INFILLING_EXAMPLES = """
    WITH docs AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS units,
               len(units) AS n, sha256('1:' || doc_id) AS digest,
               list_transform([1, 9, 17, 25], lambda start: ('0x' || substr(digest, start, 8))::BIGINT) AS h
        FROM documents
    ),
    parts AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
               coalesce(array_to_string(units[:low], ''), '') AS head,
               coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
               coalesce(array_to_string(units[high + 1:], ''), '') AS tail,
               CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                    WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
        FROM docs
    )
    SELECT doc_id, n, form,
           CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
           CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                            WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                            ELSE body END) AS output_sha256,
           sha256(body) AS restored_sha256
    FROM parts
"""
