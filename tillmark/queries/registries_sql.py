"""DuckDB SQL equivalents of `queries.registries`, run against views named after the input tables."""

_PATCHABLE_FIELDS = ("question", "dataset", "table_path", "figure_id", "figure_path")
_REQUIRED_QUESTION_IDS = "['Q01', 'Q02', 'Q03', 'Q04', 'Q05', 'Q06', 'Q07']"

_CHECKS_CTE = """checks AS (
    SELECT *, coalesce(readable AND size_bytes > 0 AND (file_path NOT LIKE '%.csv' OR row_count > 0), false) AS passed
    FROM run_outputs
    QUALIFY row_number() OVER (PARTITION BY run_id, file_path ORDER BY checked_at DESC, check_id DESC) = 1
)"""

_DISCUSSED_QUESTIONS_CTE = """discussed AS (
    SELECT run_id, question_id FROM statement_registry WHERE kind = 'interpretation'
    INTERSECT SELECT run_id, question_id FROM statement_registry WHERE kind = 'limitation'
)"""

_PATCHES_CTE = f"""patches AS (
    SELECT p.*,
        CASE WHEN field_name NOT IN {_PATCHABLE_FIELDS} THEN 'BAD_FIELD' WHEN new_value IS NULL THEN 'NO_VALUE'
             WHEN targets IS NULL THEN 'NO_TARGET' WHEN targets > 1 THEN 'AMBIGUOUS' END AS refusal
    FROM (SELECT DISTINCT * FROM registry_patches) p
    LEFT JOIN (SELECT run_id, question_id, count(*) AS targets FROM question_registry GROUP BY ALL)
    USING (run_id, question_id)
)"""

CORRELATION_CLAIM_CHECK = r"""
WITH claims AS (
    SELECT DISTINCT run_id, wording, regexp_extract(wording,
        '(?is)^(.*?(?:is|là)\s+([a-z]+)\s+(?:and|và)\s+([a-z]+),\s*(?:coefficient|hệ số)\s+)(-?\d+(?:\.\d+)?)(.*)$',
        ['head', 'a', 'b', 'number', 'tail']) AS claim
    FROM statement_registry WHERE point_id = 'Q05-I2'
), compared AS (
    SELECT *, (
        SELECT first(if(isfinite(spearman), spearman, NULL) ORDER BY row_no) FROM run_correlations r
        WHERE r.run_id = claims.run_id
            AND list_sort([lower(variable1), lower(variable2)]) = list_sort([lower(claim.a), lower(claim.b)])
    ) AS actual
    FROM claims
)
SELECT run_id, nullif(claim.a, '') AS variable1, nullif(claim.b, '') AS variable2,
    nullif(claim.number, '')::DOUBLE AS claimed, actual,
    CASE WHEN claimed IS NULL THEN 'UNPARSED' WHEN actual IS NULL THEN 'NO_VALUE'
         WHEN round(abs(claimed - actual), 12) <= 0.0005 THEN 'MATCH' ELSE 'MISMATCH' END AS status,
    if(status = 'MISMATCH', claim.head || printf('%.3f', round(actual, 3)) || claim.tail, wording) AS corrected_wording
FROM compared
"""

PATCH_AUDIT_LOG = f"""
WITH {_PATCHES_CTE}, applied AS (
    SELECT patch_id, coalesce(
        lag(new_value) OVER (PARTITION BY run_id, question_id, field_name ORDER BY issued_at, patch_id),
        CASE field_name {" ".join(f"WHEN '{name}' THEN {name}" for name in _PATCHABLE_FIELDS)} END) AS old_value
    FROM patches JOIN question_registry USING (run_id, question_id) WHERE refusal IS NULL
)
SELECT patch_id, run_id, question_id, field_name, old_value, new_value, reason,
    coalesce(refusal, if(old_value = new_value, 'UNCHANGED', 'CHANGED')) AS outcome
FROM patches LEFT JOIN applied USING (patch_id)
"""

_LATEST_PATCH_CTES = f"""{_PATCHES_CTE}, winners AS (
    SELECT run_id, question_id, map(list(field_name), list(new_value)) AS patched FROM (
        SELECT run_id, question_id, field_name, last(new_value ORDER BY issued_at, patch_id) AS new_value
        FROM patches WHERE refusal IS NULL GROUP BY ALL
    ) GROUP BY ALL
)"""


def _failed_checks_sql(figure_id_col: str, path_col: str) -> str:
    return f"""list_filter([
        if(count({figure_id_col}) OVER (PARTITION BY run_id, {figure_id_col}) > 1, 'DUPLICATE_ID', NULL),
        if(count({path_col}) OVER (PARTITION BY run_id, {path_col}) > 1, 'DUPLICATE_PATH', NULL),
        if(list_contains(files, {path_col}), NULL, 'NO_FILE')
    ], lambda name: name IS NOT NULL)"""


FIGURE_REGISTRY_PATCH_JOB = f"""
WITH {_CHECKS_CTE}, {_LATEST_PATCH_CTES}, figures AS (
    SELECT q.*, files, coalesce(patched['figure_id'], figure_id) AS new_id,
        coalesce(patched['dataset'], dataset) AS source_dataset,
        coalesce(patched['figure_path'], figure_path) AS new_path
    FROM question_registry q LEFT JOIN winners USING (run_id, question_id) LEFT JOIN (
        SELECT run_id, list(file_path) AS files FROM checks WHERE readable AND size_bytes > 0 GROUP BY run_id
    ) USING (run_id)
), checked AS (
    SELECT *, {_failed_checks_sql("new_id", "new_path")} AS failed_checks,
        {_failed_checks_sql("figure_id", "figure_path")} AS failed_before
    FROM figures
)
SELECT run_id, question_id, new_id AS figure_id, source_dataset, new_path AS figure_path, chart_type, failed_checks,
    NOT list_has_all(failed_before, failed_checks) AS broken_by_patch
FROM checked
"""

REGISTRY_PATCH_JOB = f"""
WITH {_LATEST_PATCH_CTES}
SELECT run_id, question_id, {", ".join(f"coalesce(patched['{name}'], q.{name}) AS {name}" for name in _PATCHABLE_FIELDS)},
    {" + ".join(f"(coalesce(patched['{name}'], q.{name}) IS DISTINCT FROM q.{name})::INTEGER" for name in _PATCHABLE_FIELDS)}
        AS changed_fields
FROM question_registry q LEFT JOIN winners USING (run_id, question_id)
"""

OUTPUT_VERIFICATION_UPSERT = f"""
WITH {_CHECKS_CTE}
SELECT run_id, file_path, check_id, checked_at, size_bytes, row_count, if(passed, 'PASS', 'FAIL') AS status FROM checks
"""

REGISTRY_LINK_CHECK = f"""
WITH {_CHECKS_CTE}, links AS (
    SELECT run_id, 'table' AS link_type, question_id AS record_id, table_path AS file_path FROM question_registry
    UNION SELECT run_id, 'figure', question_id, figure_path FROM question_registry
    UNION SELECT run_id, 'source', point_id, source_table FROM statement_registry WHERE kind = 'interpretation'
)
SELECT links.*,
    CASE WHEN links.file_path IS NULL THEN 'NO_PATH' WHEN size_bytes IS NULL THEN 'MISSING'
         WHEN least(size_bytes, row_count) <= 0 THEN 'EMPTY' WHEN readable IS NOT TRUE THEN 'UNREADABLE'
         ELSE 'OK' END AS status
FROM links LEFT JOIN checks USING (run_id, file_path)
"""

CHART_TYPE_COVERAGE = r"""
WITH items AS (
    SELECT *, [regexp_replace(item, '^\s+|\s+$', '', 'g') FOR item IN regexp_split_to_array(lower(chart_type), '[+;]')]
        AS names
    FROM question_registry
), runs AS (
    SELECT run_id,
        ['line chart', 'horizontal bar chart', 'histogram', 'boxplot', 'stacked bar chart', 'heatmap', 'pareto chart']
            AS required,
        list_distinct([if(name = 'profile heatmap', 'heatmap', name) FOR name IN flatten(list(names)) IF name != ''])
            AS shown,
        count(*) FILTER (chart_type ILIKE '%3d%') > 0 AS has_3d,
        count(figure_id) = count(DISTINCT figure_id) AND count(figure_path) = count(DISTINCT figure_path)
            AS figures_unique
    FROM items GROUP BY run_id
)
SELECT run_id, len(list_intersect(required, shown))::INTEGER AS covered_types,
    list_sort([name FOR name IN required IF NOT list_contains(shown, name)]) AS missing_types,
    list_sort([name FOR name IN shown IF NOT list_contains(required, name)]) AS extra_types,
    has_3d, figures_unique, if(covered_types = 7 AND figures_unique AND NOT has_3d, 'PASS', 'FAIL') AS status
FROM runs
"""

STATEMENT_WORDING_CHECK = r"""
SELECT run_id, point_id, coalesce(length(wording), 0)::INTEGER AS text_length, text_length <= 10 AS too_short,
    if(kind = 'interpretation', nullif(lower(regexp_extract(wording,
        '(?i)(?:^|[^\pL\pN_])(cause|causes|lead to|leads to|result in|results in)(?:$|[^\pL\pN_])', 1)), ''), NULL)
        AS causal_phrase,
    if(too_short OR causal_phrase IS NOT NULL, 'FAIL', 'PASS') AS status
FROM (SELECT DISTINCT * FROM statement_registry)
"""

REQUIREMENT_COVERAGE = f"""
WITH {_DISCUSSED_QUESTIONS_CTE}, passed AS (
    SELECT DISTINCT run_id, question_id FROM question_registry WHERE starts_with(technical_status, 'TECHNICALLY PASS')
), requirements AS (
    SELECT DISTINCT run_id, unnest(map_entries(MAP {{
        'At least five questions': {_REQUIRED_QUESTION_IDS}, 'Descriptive statistics': ['Q03', 'Q05'],
        'Groupby/pivot': ['Q01', 'Q02', 'Q04', 'Q07'], 'Group comparison': ['Q02', 'Q04', 'Q07'],
        'Time trend': ['Q01'], 'Revenue': ['Q01', 'Q02', 'Q06'], 'RFM': ['Q05', 'Q06', 'Q07'],
        'Interpretation and limitations': {_REQUIRED_QUESTION_IDS}
    }})) AS entry
    FROM question_registry
), asked AS (
    SELECT a.*, p.run_id IS NOT NULL AND (requirement NOT LIKE 'Interpretation%' OR d.run_id IS NOT NULL) AS done
    FROM (SELECT run_id, entry.key AS requirement, unnest(entry.value) AS question_id FROM requirements) a
    LEFT JOIN passed p USING (run_id, question_id) LEFT JOIN discussed d USING (run_id, question_id)
)
SELECT run_id, requirement, (count(*) FILTER (done))::INTEGER AS answered,
    coalesce(list(question_id ORDER BY question_id) FILTER (NOT done), []) AS missing_questions,
    if(bool_and(done) OR requirement = 'At least five questions' AND answered >= 5, 'PASS', 'FAIL') AS coverage
FROM asked GROUP BY run_id, requirement
"""

RUN_ACCEPTANCE_SUMMARY = f"""
WITH {_CHECKS_CTE}, {_DISCUSSED_QUESTIONS_CTE}, runs AS (
    SELECT run_id, count(*) AS questions_executed,
        count(*) FILTER (starts_with(technical_status, 'TECHNICALLY PASS')) AS questions_passed,
        (SELECT count(*) FROM checks c WHERE c.run_id = q.run_id) AS outputs_checked,
        (SELECT count(*) FROM checks c WHERE c.run_id = q.run_id AND passed) AS outputs_passed,
        list(question_id ORDER BY question_id) AS ids,
        (SELECT count(*) FROM discussed d WHERE d.run_id = q.run_id AND d.question_id IN {_REQUIRED_QUESTION_IDS}) AS worded
    FROM question_registry q GROUP BY run_id
)
SELECT * EXCLUDE (ids, worded),
    if(ids = {_REQUIRED_QUESTION_IDS} AND questions_passed = 7, [], ['QUESTIONS']) || if(worded = 7, [], ['STATEMENTS'])
        || if(outputs_checked > 0 AND outputs_passed = outputs_checked, [], ['OUTPUT_READBACK']) AS failed_checks,
    if(len(failed_checks) = 0, 'PASS', 'FAIL') AS status
FROM runs
"""
