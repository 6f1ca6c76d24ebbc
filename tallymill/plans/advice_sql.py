"""DuckDB SQL implementations of the text analysis reports."""

TOKENS_CTE = r"""
texts AS (
    SELECT *, regexp_extract_all(lower(coalesce(body, '')), '\p{L}+') AS tokens FROM advice_posts
),
occurring AS (
    SELECT post_id, posted_at, lang, unnest(tokens) AS word_form,
           generate_subscripts(tokens, 1) AS position
    FROM texts
)"""

WORDS_CTE = f"""{TOKENS_CTE},
matched AS (
    SELECT post_id, posted_at, lang, position, coalesce(min(lemma), word_form) AS word,
           bool_or(is_stop) AS is_stop
    FROM occurring LEFT JOIN word_forms USING (lang, word_form)
    GROUP BY post_id, posted_at, lang, position, word_form
),
words AS (SELECT * FROM matched WHERE is_stop IS NOT true)"""


def _top_phrases_sql(id_col: str, doc_count_col: str, k: int) -> str:
    """Build SQL for the top ``k`` n-grams per language and length, using ``words`` in ``position`` order."""
    return f"""
    SELECT lang, phrase_length, phrase, count(*) AS occurrences, count(DISTINCT {id_col}) AS {doc_count_col},
           row_number() OVER (PARTITION BY lang, phrase_length ORDER BY count(*) DESC, phrase)::INT
               AS place
    FROM (
        SELECT *, unnest([1, 2, 3]) AS phrase_length,
               unnest([word, word || ' ' || second, word || ' ' || second || ' ' || third]) AS phrase
        FROM (SELECT *, lead(word) OVER text AS second, lead(word, 2) OVER text AS third
              FROM words WINDOW text AS (PARTITION BY {id_col} ORDER BY position)))
    WHERE phrase IS NOT NULL GROUP BY 1, 2, 3 QUALIFY place <= {k}"""


ADVICE_CLEAN_TEXT = rf"""
WITH {TOKENS_CTE}
SELECT post_id, trim(regexp_replace(lower(coalesce(body, '')), '\PL+', ' ', 'g')) AS clean_text,
       tokens, len(tokens)::INT AS token_count
FROM texts
"""

ADVICE_THEME_PATTERNS = f"""
WITH {TOKENS_CTE},
themes AS (
    SELECT lang, count(*) AS all_posts,
           unnest(['sleep', 'sport', 'walk', 'holiday', 'rest', 'hobby']) AS theme,
           unnest(['sleep|slept|спат|спит|спал|сплю', 'sport|спорт', 'walk|прогул',
                   'holiday|отпуск', 'relax|отдых', 'hobb|хобб']) AS stems
    FROM advice_posts GROUP BY 1
)
SELECT themes.lang, theme, count(post_id) AS mentions, count(DISTINCT post_id) AS posts,
       posts / all_posts AS post_share
FROM themes LEFT JOIN occurring
    ON occurring.lang = themes.lang
   AND list_bool_or(list_transform(split(stems, '|'), lambda stem: starts_with(word_form, stem)))
GROUP BY 1, 2, all_posts
"""

ADVICE_DURATION_MENTIONS = """
WITH found AS (
    SELECT post_id, regexp_extract_all(regexp_replace(lower(body), '([0-9]+)', '<\\1', 'g'),
                                       '<[0-9]{1,3}(?:[.,]<[0-9])? ?(?:min|мин|hour|час)') AS mentions
    FROM advice_posts
)
SELECT post_id, mention_no,
       (regexp_extract(translate(mention, ',<', '.'), '[0-9.]+')::DECIMAL(7, 1)
        * CASE WHEN regexp_matches(mention, 'hour|час') THEN 60 ELSE 1 END)::DECIMAL(7, 1) AS minutes
FROM (SELECT post_id, unnest(mentions) AS mention, generate_subscripts(mentions, 1)::INT AS mention_no
      FROM found)
"""

ADVICE_LEMMATISE = f"""
WITH {WORDS_CTE}
SELECT post_id,
       coalesce(list(word ORDER BY position) FILTER (word IS NOT NULL AND is_stop IS NOT true), [])
           AS lemmas,
       count(word)::INT AS token_count, count(*) FILTER (is_stop)::INT AS stop_count,
       count(word) FILTER (is_stop IS NULL)::INT AS unknown_count
FROM advice_posts LEFT JOIN matched USING (post_id) GROUP BY 1
"""

ADVICE_COLLOCATIONS = f"""
WITH {WORDS_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY lang, word) AS n, count(*) OVER (PARTITION BY lang) AS total
    FROM words
),
pairs AS (
    SELECT lang, total, word AS first_word, lead(word) OVER post AS second_word,
           n AS first_count, lead(n) OVER post AS second_count
    FROM counted WINDOW post AS (PARTITION BY post_id ORDER BY position)
)
SELECT lang, first_word, second_word, count(*) AS pair_count, first_count, second_count,
       log2(count(*) * total / (first_count * second_count)) AS pmi
FROM pairs WHERE second_word IS NOT NULL GROUP BY 1, 2, 3, 5, 6, total HAVING count(*) >= 5
"""

_WORD_SETS_CTE = ", ".join(f"""
    sets_{size} AS (
        SELECT post_id, lang, all_posts, added.word, smaller.word_set || ' ' || added.word AS word_set
        FROM sets_{size - 1} smaller JOIN sets_1 added USING (post_id, lang, all_posts)
        WHERE added.word > smaller.word
        QUALIFY count(*) OVER (PARTITION BY lang, smaller.word_set, added.word) * 50
                >= greatest(250, all_posts)
    )""" for size in (2, 3, 4))

ADVICE_FREQUENT_WORD_SETS = f"""
WITH {WORDS_CTE},
sets_1 AS (
    SELECT *, word AS word_set
    FROM (SELECT DISTINCT post_id, lang, word FROM words)
    JOIN (SELECT lang, count(*) AS all_posts FROM advice_posts GROUP BY 1) USING (lang)
    QUALIFY count(*) OVER (PARTITION BY lang, word) * 50 >= greatest(250, all_posts)
), {_WORD_SETS_CTE}
SELECT lang, word_set, len(split(word_set, ' '))::INT AS set_size, count(*) AS posts,
       count(*) / all_posts AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY lang, word_set, all_posts
"""

ADVICE_TEXT_ANALYSIS = f"WITH {WORDS_CTE} {_top_phrases_sql('post_id', 'posts', 50)}"

DOCUMENT_TOP_PHRASES = rf"""
WITH words AS (
    SELECT doc_id, coalesce(lang, 'unknown') AS lang, unnest(tokens) AS word,
           generate_subscripts(tokens, 1) AS position
    FROM (SELECT doc_id, lang, regexp_extract_all(lower(text), '\pL+') AS tokens FROM documents)
) {_top_phrases_sql("doc_id", "document_count", 20)}
"""
