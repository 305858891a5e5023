"""Plain DuckDB equivalents of the corpus queries, limited to the columns expressible in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _tokenize_sql(text_expr: str = "text") -> str:
    return f"SELECT *, regexp_extract_all(coalesce({text_expr}, ''), {_WORD_PATTERN}) AS words FROM documents"


def _word_windows_sql(width: int | str) -> str:
    """Build SQL that selects each `width`-word `phrase` and its `start` from the `split` table."""
    starts = f"range(1, len(words) - {width} + 2)"
    return f"""
    SELECT doc_id, unnest({starts}) AS start,
        unnest([array_to_string(words[i : i + {width} - 1], ' ') FOR i IN {starts}]) AS phrase
    FROM split WHERE len(words) > 0"""


PASSAGE_DEDUP_SQL = f"""
WITH split AS ({_tokenize_sql()}), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place, true AS goes
    FROM (FROM ({_word_windows_sql(35)}) QUALIFY count(*) OVER (PARTITION BY phrase) > 1)
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
)
SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN places USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""

BASE_QUALITY_COUNTS = f"""
WITH split AS ({_tokenize_sql()}), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeated FROM (
        SELECT doc_id, unnest(range(start, start + 8)) AS place
        FROM (FROM ({_word_windows_sql(8)}) QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    ) GROUP BY doc_id
), texts AS (
    SELECT doc_id, words, coalesce(text, '') AS whole,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM (
        SELECT doc_id, source, n_pages, unnest(parts) AS line,
            generate_subscripts(parts, 1) AS place
        FROM (
            SELECT *, string_split(text, chr(10)) AS parts,
                count(*) OVER (PARTITION BY source) AS n_pages
            FROM documents
        )
    )
), judged AS (
    SELECT doc_id, line, place, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS n,
        trimmed != '' AND n >= 5 AND n / n_pages > 0.01 AS goes
    FROM lines
)
SELECT doc_id, source,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text,
    count(line) AS n_lines, count(*) FILTER (goes) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS ({_tokenize_sql(_LOWERCASE_TEXT_SQL)}), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, phrase FROM ({_word_windows_sql("least(4, len(words))")}))
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM shingles a JOIN shingles b USING (phrase)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id, size"""

# DuckDB has no CRC-32 function, so compute it bit by bit over the digits of the id.
_ID_CRC32 = """xor(4294967295, list_reduce(
    [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
    lambda crc, code: list_reduce(
        range(8), lambda c, bit: xor(c >> 1, (c & 1) * 3988292384), xor(crc, code)
    ),
    4294967295
))"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' end')) AS token
    FROM (SELECT *, {_ID_CRC32} % 10 = 0 AS held_out FROM ({_tokenize_sql(_LOWERCASE_TEXT_SQL)}))
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token),
    (SELECT coalesce(sum(c), 0)::DOUBLE AS n, count(*) AS v FROM counts)
GROUP BY doc_id, held_out, n"""
