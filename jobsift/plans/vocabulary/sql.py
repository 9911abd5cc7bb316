"""DuckDB reference queries for the vocabulary reports and dictionary tagging."""

from jobsift.plans.sql import (
    CURRENT_ROWS_CTE,
    LABELLED_IDS_SQL,
    SKILL_TERMS_CTE,
    normalise_sql,
    label_items,
)
from jobsift.schemas import LEAVES, SKILL_LISTS, TEXT, TEXTS


def _tokens(expr: str) -> str:
    return rf"[rtrim(run, '.') FOR run IN regexp_extract_all(lower({expr}), '[\pL\pN+#.]+') IF rtrim(run, '.') <> '']"


_SKILL_FIELDS = [leaf.name for leaf in SKILL_LISTS]
_SPELLINGS = f"""spellings AS (
    SELECT field, {normalise_sql("alias")} AS term, min(canonical) AS canonical FROM label_vocabulary GROUP BY 1, 2)"""
_CHECKED_VALUES = f"""{label_items(leaf for leaf in LEAVES if leaf.data_type in (TEXT, TEXTS))}, {_SPELLINGS},
checked AS (
    SELECT *, EXISTS (FROM label_vocabulary v WHERE v.field = i.field AND v.canonical = i.item) AS conforms,
           EXISTS (FROM spellings s WHERE s.field = i.field AND s.term = {normalise_sql("i.item")}) AS has_alias
    FROM label_items i WHERE field IN (SELECT field FROM label_vocabulary))"""

VIOLATIONS_SQL = f"""
WITH {_CHECKED_VALUES}
SELECT job_id, field, item AS bad_value, count(*) AS occurrences FROM checked
WHERE job_id IS NOT NULL AND NOT conforms GROUP BY ALL
"""

CONFORMANCE_SQL = f"""
WITH {_CHECKED_VALUES}
SELECT field, count(item) AS value_count, count(item) FILTER (conforms) AS conforming,
       count(item) FILTER (NOT conforms AND has_alias) AS fixable, value_count - conforming - fixable AS unmatched,
       (fixable + unmatched) / nullif(value_count, 0) AS violation_rate
FROM (SELECT DISTINCT field FROM label_vocabulary
      WHERE field IN {[leaf.name for leaf in LEAVES if leaf.data_type in (TEXT, TEXTS)]})
LEFT JOIN checked USING (field) GROUP BY field
"""

STANDARD_SKILLS_SQL = f"""
WITH {SKILL_TERMS_CTE}, {_SPELLINGS}
SELECT job_id, field, coalesce(canonical, term) AS term, count(*) AS mentions, count(canonical) > 0 AS known
FROM skill_terms LEFT JOIN spellings USING (field, term) GROUP BY 1, 2, 3
"""

RENAMED_SKILLS_SQL = f"""
WITH RECURSIVE {label_items(SKILL_LISTS)}, {_SPELLINGS},
walks AS (
    SELECT field, term, canonical AS name, [canonical] AS visited FROM spellings
    UNION ALL
    SELECT w.field, w.term, s.canonical, list_append(visited, s.canonical)
    FROM walks w JOIN spellings s ON s.field = w.field AND s.term = {normalise_sql("w.name")}
    WHERE NOT list_contains(visited, s.canonical)),
ends AS (
    SELECT field, term, name AS final_name, len(visited)::INT AS hops FROM walks w
    WHERE NOT EXISTS (FROM spellings s WHERE s.field = w.field AND s.term = {normalise_sql("w.name")}
                                         AND s.canonical <> w.name)),
used AS (
    SELECT field, {normalise_sql("item")} AS term, count(DISTINCT job_id) AS postings FROM label_items
    WHERE job_id IS NOT NULL GROUP BY 1, 2)
SELECT field, term, final_name, hops, postings
FROM used SEMI JOIN spellings USING (field, term) LEFT JOIN ends USING (field, term)
"""

DICTIONARY_TAGS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
aliases AS (SELECT field, canonical, {_tokens("alias")} AS wanted FROM label_vocabulary WHERE field IN {_SKILL_FIELDS}),
alias_words AS (
    SELECT DISTINCT field, canonical, wanted, unnest(wanted) AS word, generate_subscripts(wanted, 1) AS place
    FROM aliases),
text_words AS (
    SELECT job_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT job_id, {_tokens("job_description")} AS words FROM current_rows)),
matches AS (
    SELECT job_id, field, canonical, t.place - a.place AS start FROM text_words t JOIN alias_words a USING (word)
    GROUP BY job_id, field, canonical, wanted, start HAVING count(*) = len(wanted))
SELECT job_id, field, canonical, count(DISTINCT start) AS mentions FROM matches GROUP BY ALL
"""

TAGGER_SCORES_SQL = f"""
WITH tags AS (
    SELECT field, predicted.mentions NOTNULL AS is_predicted, standard.mentions NOTNULL AS is_true
    FROM ({DICTIONARY_TAGS_SQL}) predicted(job_id, field, term) FULL JOIN ({STANDARD_SKILLS_SQL}) standard
    USING (job_id, field, term)
    WHERE job_id IN {LABELLED_IDS_SQL} AND job_id IN (SELECT job_id FROM staged_postings))
SELECT field, count(*) FILTER (is_predicted AND is_true) AS true_positives,
       count(*) FILTER (NOT is_true) AS false_positives, count(*) FILTER (NOT is_predicted) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS tag_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS tag_recall
FROM (SELECT unnest({_SKILL_FIELDS}) AS field) LEFT JOIN tags USING (field) GROUP BY field
"""
