"""What the source queries return, stated in plain DuckDB SQL over the raw tables. The tests compare the two."""

EXTRACT_SINCE_CHECKPOINT = """
SELECT *, max(_updated_at) OVER () AS next_checkpoint FROM customer_feed WHERE _updated_at > TIMESTAMP '2026-01-01'
"""

LANDING_APPEND = """
WITH first_run AS (
    SELECT * FROM order_feed WHERE _loaded_at < TIMESTAMP '2026-01-16' AND _updated_at > TIMESTAMP '2026-01-01'
)
SELECT *, 1 AS run_no FROM first_run
UNION ALL
SELECT *, 2 FROM order_feed
WHERE _updated_at > (SELECT coalesce(max(_updated_at), TIMESTAMP '2026-01-01') FROM first_run)
"""


def _fields(source: str, names: list[str]) -> str:
    """Each line with whether it has the right number of fields, and their unquoted texts."""
    line = "^" + ",".join(['(?:"((?:[^"]|"")*)"|([^",]*))'] * len(names)) + "$"
    texts = ", ".join(
        f"""nullif(replace(parts.quoted_{name}, '""', '"') || parts.plain_{name}, '') AS {name}"""
        for name in names
    )
    groups = [f"{form}_{name}" for name in names for form in ("quoted", "plain")]
    return f"""(
    SELECT *, regexp_matches(line_text, '{line}') AS well_formed, {texts}
    FROM (SELECT *, regexp_extract(line_text, '{line}', {groups}) AS parts FROM {source})
)"""


INVALID_AMOUNT_PREDICATE = (
    r"NOT regexp_full_match(amount, '-?[0-9]{1,8}(\.[0-9]{1,2})?')"
)
INVALID_TIMESTAMP_PREDICATE = """(created_at IS NOT NULL AND (created_at LIKE '0000%' OR length(created_at) != 19
    OR strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM created_at))"""

CAMPAIGN_CTES = f"""
numbered_lines AS (
    SELECT *, row_number() OVER file AS position, first(line_text) OVER file AS header
    FROM campaign_lines WHERE trim(line_text, ' ') != ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
),
judged_lines AS (
    SELECT *, CASE
        WHEN header != 'id,customer_id,channel,amount,created_at' THEN 'header'
        WHEN NOT well_formed THEN 'field_count'
        WHEN NOT regexp_full_match(id, '[0-9]{{1,18}}') THEN 'id'
        WHEN NOT regexp_full_match(customer_id, '[0-9]{{1,18}}') THEN 'customer_id'
        WHEN {INVALID_AMOUNT_PREDICATE} THEN 'amount'
        WHEN {INVALID_TIMESTAMP_PREDICATE} THEN 'created_at'
    END AS reason
    FROM {_fields("numbered_lines", ["id", "customer_id", "channel", "amount", "created_at"])}
    WHERE position > 1
),
campaigns AS (
    SELECT file_name, TRY_CAST(id AS BIGINT) AS id, TRY_CAST(customer_id AS BIGINT) AS customer_id, channel,
           TRY_CAST(amount AS DECIMAL(10, 2)) AS amount, TRY_CAST(created_at AS TIMESTAMP) AS created_at
    FROM judged_lines WHERE reason IS NULL
)"""

CAMPAIGN_LOAD = f"WITH {CAMPAIGN_CTES} SELECT * FROM campaigns"

CAMPAIGN_REJECTS = f"""
WITH {CAMPAIGN_CTES} SELECT file_name, line_text, reason FROM judged_lines WHERE reason IS NOT NULL
"""

CAMPAIGN_NEW_FILES = """
SELECT *, header IS NOT DISTINCT FROM 'id,customer_id,channel,amount,created_at' AS header_ok
FROM (
    SELECT file_name, date_trunc('second', max(modified_at)) AS modified_at,
           arg_min(line_text, line_no) FILTER (trim(line_text, ' ') != '') AS header,
           greatest(count(*) FILTER (trim(line_text, ' ') != '') - 1, 0) AS data_lines
    FROM campaign_lines GROUP BY file_name
)
WHERE modified_at > TIMESTAMP '2026-01-01 02:00:00'
"""

SEED_CSV_LOAD = f"""
WITH records AS (SELECT * FROM lookup_lines WHERE trim(line_text, ' ') != '' ORDER BY line_no OFFSET 1)
SELECT TRY_CAST(id AS BIGINT) AS id, TRY_CAST(amount AS DECIMAL(10, 2)) AS amount,
       TRY_CAST(created_at AS TIMESTAMP) AS created_at
FROM (
    SELECT * FROM {_fields("records", ["id", "amount", "created_at"])}
    WHERE well_formed AND (NOT regexp_full_match(id, '[0-9]{{1,18}}') OR {INVALID_AMOUNT_PREDICATE} OR {INVALID_TIMESTAMP_PREDICATE}) IS NOT TRUE
)
"""

CAMPAIGN_PREFIX_SYNC = f"""
WITH {CAMPAIGN_CTES},
files AS (
    SELECT file_name, max(modified_at) AS time,
           arg_min(line_text, line_no) FILTER (trim(line_text, ' ') != '') AS header
    FROM campaign_lines GROUP BY file_name
)
SELECT strftime(time, '%Y-%m') AS folder, file_name, IF(day(time) >= 16, 1, 2) AS run_no,
       CASE WHEN header IS NULL THEN 'empty' WHEN header = 'id,customer_id,channel,amount,created_at' THEN 'loaded'
            ELSE 'refused' END AS outcome,
       (SELECT count(*) FROM campaigns c WHERE c.file_name = f.file_name) AS loaded_rows,
       coalesce((SELECT sum(amount) FROM campaigns c WHERE c.file_name = f.file_name), 0)::DECIMAL(20, 2)
           AS amount_total,
       (SELECT count(reason) FROM judged_lines j WHERE j.file_name = f.file_name) AS rejected_rows
FROM files f
"""

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

SEEDS_BY_COLUMN_NAME = f"""
WITH cut AS (
    SELECT file_name, line_no, regexp_full_match(line_text || ',', '(?:{CSV_FIELD_PATTERN})+') AS well_formed,
           [nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '{CSV_FIELD_PATTERN}', 1)] AS fields
    FROM campaign_lines WHERE trim(line_text, ' ') != ''
),
named AS (
    SELECT *, first(fields) OVER file AS names FROM cut WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY first(well_formed) OVER file AND row_number() OVER file > 1
),
records AS (
    SELECT *, fields[list_position(names, 'id')] AS id, fields[list_position(names, 'amount')] AS amount,
           fields[list_position(names, 'created_at')] AS created_at,
           [name NOT IN ('id', 'amount', 'created_at') FOR name IN names] AS is_other
    FROM named WHERE well_formed AND len(fields) = len(names) AND list_unique(names) = len(names)
)
SELECT file_name, TRY_CAST(id AS BIGINT) AS id, TRY_CAST(amount AS DECIMAL(10, 2)) AS amount,
       TRY_CAST(created_at AS TIMESTAMP) AS created_at, list_where(names, is_other) AS other_names,
       list_where(fields, is_other) AS other_values
FROM (FROM records WHERE (NOT regexp_full_match(id, '[0-9]{{1,18}}') OR {INVALID_AMOUNT_PREDICATE} OR {INVALID_TIMESTAMP_PREDICATE}) IS NOT TRUE)
"""
