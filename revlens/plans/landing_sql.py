"""DuckDB statements of what the landing jobs return, over ``landing_lines``,
``file_manifest`` and ``landed_reviews``."""

from ..schema import REVIEW_COLUMNS

_LINES = r"""
WITH n AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line, ends_with(line, chr(13)) AS had_cr
  FROM landing_lines
), h AS (SELECT file_name, string_split(line, chr(9)) AS header FROM n WHERE line_no = 1),
d AS (
  SELECT n.file_name, n.line_no, n.line, string_split(n.line, chr(9)) AS f, h.header
  FROM n JOIN h USING (file_name) WHERE n.line_no > 1
)
"""


def _field(name: str) -> str:
    pos = f"coalesce(list_position(header, '{name}'), 0)"
    return f"NULLIF(CASE WHEN {pos} > 0 THEN f[{pos}] END, '') AS {name}"


PARSE_LANDING_LINES = _LINES + f"""
SELECT file_name, line_no, {", ".join(_field(c) for c in REVIEW_COLUMNS)}
FROM d WHERE line <> '' AND len(f) <= len(header)
"""

QUARANTINE_MALFORMED_LINES = _LINES + """
SELECT file_name, line_no, CASE WHEN line = '' THEN 'blank' ELSE 'too_many_fields' END AS reason,
  CAST(len(f) AS INTEGER) AS field_count, CAST(len(header) AS INTEGER) AS expected_fields, line
FROM d WHERE line = '' OR len(f) > len(header)
"""

_STANDARD = "[" + ", ".join(f"'{c}'" for c in REVIEW_COLUMNS) + "]"

LANDING_LINE_HEALTH = _LINES + f""",
per AS (
  SELECT file_name, count(*) AS lines, bool_and(had_cr) AS crlf,
    count(*) FILTER (WHERE line_no > 1 AND line = '') AS blank_lines
  FROM n GROUP BY file_name
), dl AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE len(f) < len(header)) AS short_lines,
    count(*) FILTER (WHERE len(f) > len(header)) AS long_lines
  FROM d WHERE line <> '' GROUP BY file_name
)
SELECT per.file_name, per.lines, CAST(len(h.header) AS INTEGER) AS header_fields, per.crlf,
  coalesce(dl.data_lines, 0) AS data_lines, coalesce(dl.short_lines, 0) AS short_lines,
  coalesce(dl.long_lines, 0) AS long_lines, per.blank_lines,
  coalesce(h.header = {_STANDARD}, false) AS has_standard_header
FROM per LEFT JOIN h USING (file_name) LEFT JOIN dl USING (file_name)
"""

CHECK_MANIFEST_COVERAGE = """
WITH m AS (
  SELECT file_name, CAST(count(*) AS INTEGER) AS manifest_entries, CAST(min(position) AS INTEGER) AS first_position
  FROM file_manifest GROUP BY file_name
), l AS (SELECT source_file AS file_name, count(*) AS landed_rows FROM landed_reviews GROUP BY source_file)
SELECT coalesce(m.file_name, l.file_name) AS file_name, coalesce(m.manifest_entries, 0) AS manifest_entries,
  m.first_position, coalesce(l.landed_rows, 0) AS landed_rows,
  CASE WHEN m.file_name IS NULL THEN 'unlisted' WHEN l.file_name IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM m FULL JOIN l ON m.file_name = l.file_name
"""

_HEADERS = r"SELECT file_name, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS names FROM landing_lines WHERE line_no = 1"

LANDING_FILE_COLUMNS = f"""
WITH h AS ({_HEADERS}),
p AS (SELECT file_name, unnest(names) AS column_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS position FROM h)
SELECT *, CASE WHEN list_contains({_STANDARD}, column_name) THEN 'expected' ELSE 'extra' END AS status FROM p
UNION ALL
SELECT h.file_name, e.column_name, NULL, 'missing'
FROM h, (SELECT unnest({_STANDARD}) AS column_name) e WHERE NOT list_contains(h.names, e.column_name)
"""
