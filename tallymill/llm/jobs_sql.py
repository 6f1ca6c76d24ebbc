"""DuckDB reference queries for the corpus jobs expressible in SQL, used by tests to compare results."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _words(text_expr: str, pattern: str) -> str:
    """Build a query for each document ``word``, its zero-based ``place`` and the words left (``remain``)."""
    return f"""
    select doc_id, unnest(w) as word, unnest(range(len(w))) as place, unnest(range(len(w), 0, -1)) as remain
    from (select doc_id, regexp_extract_all({text_expr}, {pattern}) as w from documents)"""


def _ngram_sql(size: int) -> str:
    """Build a SQL expression for the space-separated n-gram starting at each row of ``_words``."""
    lead_exprs = ", ".join(
        f"lead(word, {n}) over (partition by doc_id order by place)"
        for n in range(1, size)
    )
    return f"concat_ws(' ', word, {lead_exprs})"


NEAR_DUPLICATES = f"""
with recursive shingles as (
    select distinct doc_id, {_ngram_sql(5)} as shingle
    from ({_words(_LOWERCASE_TEXT_SQL, _NON_WHITESPACE_PATTERN)}) qualify remain >= 5 or place = 0
), sizes as (
    select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by doc_id
), common as (
    select a.doc_id as a, b.doc_id as b, count(*) as n
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id group by all
), links as (
    select a, b, 2 * common.n = x.n + y.n as is_equal
    from common join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * common.n >= 75 * (x.n + y.n - common.n)
), reached as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, b from reached join links on a = other
)
select doc_id, n as n_shingles,
       (select min(other) from reached where reached.doc_id = sizes.doc_id) as component_id,
       least(doc_id, (select min(b) from links where a = doc_id and is_equal)) as class_id,
       (select count(*) from links where a = doc_id) as n_links
from sizes
"""

REPEATED_PASSAGES = f"""
with words as (
    select *, if(remain >= 35, {_ngram_sql(35)}, null) as passage from ({_words("text", _NON_WHITESPACE_PATTERN)})
), counted as (
    select *, count(passage) over (partition by passage) > 1 as repeats from words
), covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 34 preceding) as removed
    from counted
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
"""

BENCHMARK_CONTAMINATION = f"""
with texts as (
    select doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) as w from documents
), items as (
    select item_id::varchar as item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) as w from benchmark
), item_windows as (
    select item_id, least(len(w), 13) as size,
           unnest([array_to_string(w[i:i + 12], ' ') for i in range(1, greatest(len(w) - 11, 2))]) as phrase
    from items where len(w) > 0
), text_windows as (
    select doc_id, unnest(range(len(w) - size + 1)) as place,
           unnest([array_to_string(w[i:i + size - 1], ' ') for i in range(1, len(w) - size + 2)]) as phrase
    from texts, (select distinct size from item_windows)
), hits as (
    select doc_id, count(distinct word) as n_hit, list_sort(list(distinct item_id)) as item_ids
    from (select doc_id, item_id, unnest(range(place, place + size)) as word
          from text_windows join item_windows using (phrase))
    group by doc_id
)
select doc_id, len(w) as n_words, coalesce(hits.n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) as contaminated
from texts left join hits using (doc_id)
"""
