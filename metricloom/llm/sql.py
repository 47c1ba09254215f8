"""Brute-force DuckDB reference SQL defining the expected results of the exact corpus queries."""

NEAREST_SIGN_CODES = """
    WITH codes AS (
        SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false))
            AS bits
        FROM embeddings WHERE vec_id NOTNULL AND len(embedding) > 0 GROUP BY ALL)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT
        AS "rank", vec_id, distance
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id,
            len(list_filter(list_zip(q.bits, c.bits), lambda p: p[1] != p[2]))::INT AS distance
        FROM codes q, codes c WHERE q.vec_id % 50 = 0 AND q.vec_id != c.vec_id)
    QUALIFY "rank" <= 10"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
    WITH pages AS (
        SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages,
            string_split(text, chr(10)) AS lines
        FROM documents),
    boilerplate AS (
        SELECT source, list(line) AS dropped FROM (
            SELECT source, trim(raw, ' ' || chr(9) || chr(13)) AS line
            FROM (SELECT *, unnest(lines) AS raw FROM pages) WHERE line != '' GROUP BY ALL
            HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) / max(site_pages) > 0.02)
        GROUP BY source)
    SELECT doc_id, source, if(len(kept) = 0, '', array_to_string(kept, chr(10))) AS text,
        coalesce(len(lines), 0)::INT AS n_lines,
        coalesce(len(lines) - len(kept), 0)::INT AS n_lines_dropped
    FROM (
        SELECT *, list_filter(lines, lambda raw:
            NOT list_contains(coalesce(dropped, []), trim(raw, ' ' || chr(9) || chr(13)))) AS kept
        FROM pages LEFT JOIN boilerplate USING (source))"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(max(text), ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents WHERE doc_id NOTNULL GROUP BY doc_id),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                  generate_subscripts(words, 1) AS place FROM split)
        QUALIFY place <= greatest(n_words - 4, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY ALL HAVING 100 * count(*) >= 75 * (max(a.n_shingles + b.n_shingles) - count(*))),
    reach(doc_id, one) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT doc_id, other FROM reach JOIN links USING (one))
    SELECT doc_id, n_shingles, min(one) AS component_id
    FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

SOURCE_DIVERGENCE = r"""
    WITH docs AS (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang,
            coalesce(source, '') AS source, regexp_extract_all(
                translate(coalesce(text, ''),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents),
    uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
    kept AS (
        SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
    overall AS (
        SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q
        FROM kept),
    sources AS (SELECT DISTINCT lang, source FROM docs),
    shares AS (
        SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
        FROM (SELECT lang, source, term, q, count(doc) AS n
              FROM sources JOIN overall USING (lang) LEFT JOIN uses USING (lang, source, term)
              GROUP BY ALL)),
    scored AS (
        SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
            coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS score
        FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
        LEFT JOIN shares x ON (x.lang, x.source) = (a.lang, a.source)
        LEFT JOIN shares y ON (y.lang, y.source, y.term) = (b.lang, b.source, x.term)
        GROUP BY ALL
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
        FROM shares WHERE n > 0 AND p > q)
    SELECT lang, source, part, item, score::BIGINT AS "value",
        row_number() OVER (PARTITION BY lang, source, part ORDER BY score DESC, item)::INT AS "rank"
    FROM scored QUALIFY part = 'pair' OR "rank" <= 10"""
