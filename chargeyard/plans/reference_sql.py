"""Reference SQL (DuckDB dialect) that states what each job returns.

Every statement reads the landing tables as views named after them
(``source_files``, ``tall_charge_rows``, ...).  The statements restate each
job's result independently of the Spark code, so tests can run both and
compare.  Shared pieces (number and date parsing, title case, the silver and
stage rows) are built once below and reused.
"""

from __future__ import annotations

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CUTOFF = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"
MEASURES = [
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "estimated_amount",
    "standard_charge_min",
    "standard_charge_max",
]
PRICES = [
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "estimated_amount",
    "standard_charge_methodology",
    "standard_charge_min",
    "standard_charge_max",
]
CANONICAL = [
    "file_path", "hospital_name", "hospital_location", "last_updated_on", "description", "cpt_code",
    "setting", "payer_name", "plan_name", *PRICES,
]
TEXT_COLUMNS = [c for c in CANONICAL if c not in MEASURES]


def is_num(c: str) -> str:
    return f"regexp_full_match(trim({c}), '{DECIMAL_RE}')"


def num(c: str) -> str:
    return f"(CASE WHEN {is_num(c)} THEN CAST(trim({c}) AS DOUBLE) END)"


def pdate(c: str) -> str:
    s = f"trim({c})"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({s}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({s}, '%m-%d-%Y') AS DATE) "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"
    )


def title(c: str) -> str:
    return (
        f"array_to_string(list_transform(string_split({c}, ' '), "
        f"lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ')"
    )


def payer_std(c: str, titled: bool = True) -> str:
    low = f"lower(trim({c}))"
    expr = (
        f"(CASE WHEN {c} IS NULL THEN 'unknown' "
        f"WHEN contains({low}, 'blue cross blue shield') THEN 'blue cross' "
        f"WHEN contains({low}, 'bcbs') THEN 'blue cross' "
        f"WHEN contains({low}, 'aetna health') THEN 'aetna' "
        f"WHEN contains({low}, 'united healthcare') THEN 'unitedhealth' "
        f"WHEN contains({low}, 'uhc') THEN 'unitedhealth' "
        f"WHEN contains({low}, 'cigna health') THEN 'cigna' "
        f"WHEN contains({low}, 'kaiser permanente') THEN 'kaiser' "
        f"ELSE {low} END)"
    )
    return title(expr) if titled else expr


def norm_addr(c: str) -> str:
    return f"regexp_replace(replace({c}, ';', ','), '[ \\t]*,[ \\t]*', ', ', 'g')"


def addr_parts(c: str) -> str:
    n = norm_addr(c)
    return (
        f"nullif({title(f'split_part({n}, {chr(39)},{chr(39)}, 1)')}, '') AS hospital_street, "
        f"CASE WHEN contains({n}, ',') THEN nullif({title(f'trim(split_part({n}, {chr(39)},{chr(39)}, 2))')}, '') END AS hospital_city, "
        f"nullif(regexp_extract({n}, '\\b([A-Z]{{2}})\\b[ \\t]*,?[ \\t]*[0-9]{{5}}(-[0-9]{{4}})?$', 1), '') AS hospital_state, "
        f"nullif(regexp_extract({n}, '(^|[^0-9])([0-9]{{5}}(-[0-9]{{4}})?)$', 2), '') AS hospital_zip"
    )


def cpt_of(slots, prefix: str = "r.", code: str = "code_{}", typ: str = "code_{}_type") -> tuple[str, str]:
    """(code expression, qualifying condition) for the lowest slot typed exactly 'CPT'."""
    whens = " ".join(f"WHEN {prefix}{typ.format(i)} = 'CPT' THEN {prefix}{code.format(i)}" for i in slots)
    cond = " OR ".join(f"{prefix}{typ.format(i)} = 'CPT'" for i in slots)
    return f"(CASE {whens} END)", f"({cond})"


_TALL_CODE, _TALL_COND = cpt_of(range(1, 5))
_TYPED_CODE, _TYPED_COND = cpt_of(range(1, 4))

TALL_ROWS_SQL = f"""
SELECT r.file_path, s.hospital_name, s.hospital_location, s.last_updated_on, r.description,
       {_TALL_CODE} AS cpt_code, r.setting, r.payer_name, r.plan_name,
       {", ".join("r." + c for c in PRICES)}
FROM tall_charge_rows r JOIN source_files s ON r.file_path = s.file_path
WHERE {_TALL_COND}
"""

TYPED_ROWS_SQL = f"""
SELECT r.file_path, s.hospital_name, s.hospital_location, s.last_updated_on, r.description,
       {_TYPED_CODE} AS cpt_code, r.setting, r.payer_name, r.plan_name,
       {", ".join(num("r." + c) + " AS " + c if c in MEASURES else "r." + c for c in PRICES)}
FROM typed_charge_rows r JOIN source_files s ON r.file_path = s.file_path
WHERE {_TYPED_COND}
"""

LABELLED_ROWS_SQL = """
SELECT r.file_path, s.hospital_name, s.hospital_location, s.last_updated_on, r.description,
       r.code AS cpt_code, r.setting, r.payer_name, r.plan_name,
       r.gross_charge AS standard_charge_gross, CAST(NULL AS DOUBLE) AS standard_charge_discounted_cash,
       r.standard_charge AS standard_charge_negotiated_dollar, r.charge_percent AS standard_charge_negotiated_percentage,
       r.methodology AS standard_charge_negotiated_algorithm, CAST(NULL AS DOUBLE) AS estimated_amount,
       CAST(NULL AS VARCHAR) AS standard_charge_methodology, r.min_charge AS standard_charge_min,
       r.max_charge AS standard_charge_max
FROM labelled_charge_rows r JOIN source_files s ON r.file_path = s.file_path
WHERE r.code_type = 'CPT'
"""

DOCUMENT_ROWS_SQL = """
SELECT file_path, hospital_name, hospital_location, last_updated_on, item.description AS description,
       code.code AS cpt_code, ch.setting AS setting, p.payer_name AS payer_name, p.plan_name AS plan_name,
       ch.gross_charge AS standard_charge_gross, ch.discounted_cash AS standard_charge_discounted_cash,
       p.standard_charge_dollar AS standard_charge_negotiated_dollar,
       p.standard_charge_percentage AS standard_charge_negotiated_percentage,
       p.standard_charge_algorithm AS standard_charge_negotiated_algorithm,
       p.estimated_amount AS estimated_amount, p.methodology AS standard_charge_methodology,
       ch.minimum AS standard_charge_min, ch.maximum AS standard_charge_max
FROM (
  SELECT *, unnest(CASE WHEN len(ch.payers_information) > 0 THEN ch.payers_information ELSE [NULL] END) AS p
  FROM (
    SELECT *, unnest(item.standard_charges) AS ch
    FROM (
      SELECT *, unnest(item.code_information) AS code
      FROM (
        SELECT d.file_path, d.hospital_name, d.last_updated_on, d.hospital_address[1] AS hospital_location,
               unnest(d.standard_charge_information) AS item
        FROM charge_documents d
      )
    )
    WHERE code.type = 'CPT'
  )
)
"""

# Wide headers parsed into cell positions: base columns, and per payer-plan group each attribute.
WIDE_PLAN_CTES = """
wide_hdr AS (
  SELECT s.file_path, unnest(s.header) AS hdr, generate_subscripts(s.header, 1) AS pos
  FROM source_files s WHERE s.layout = 'wide' AND s.header IS NOT NULL
),
wide_pc AS (
  SELECT file_path, pos, hdr, string_split(hdr, '|') AS parts FROM wide_hdr
  WHERE (starts_with(hdr, 'standard_charge|') OR starts_with(hdr, 'estimated_amount|')
         OR starts_with(hdr, 'additional_payer_notes|'))
    AND len(string_split(hdr, '|')) >= 3
    AND hdr NOT IN ('standard_charge|gross', 'standard_charge|discounted_cash', 'standard_charge|min', 'standard_charge|max')
),
wide_pcols AS (
  SELECT file_path, pos, hdr, parts[1] AS charge_type, parts[2] AS payer, parts[3] AS plan,
         CASE WHEN len(parts) = 3 THEN parts[1] ELSE parts[4] END AS attribute
  FROM wide_pc
),
wide_groups AS (
  SELECT file_path, payer, plan, min(pos) AS gpos,
    min(pos) FILTER (WHERE attribute = 'negotiated_dollar') AS negotiated_dollar_pos,
    min(pos) FILTER (WHERE attribute = 'negotiated_percentage') AS negotiated_percentage_pos,
    min(pos) FILTER (WHERE attribute = 'negotiated_algorithm') AS negotiated_algorithm_pos,
    min(pos) FILTER (WHERE attribute = 'methodology') AS methodology_pos,
    min(pos) FILTER (WHERE attribute = 'estimated_amount') AS estimated_amount_pos,
    min(pos) FILTER (WHERE attribute = 'additional_payer_notes') AS additional_payer_notes_pos
  FROM wide_pcols GROUP BY file_path, payer, plan
),
wide_base AS (
  SELECT s.file_path, s.hospital_name, s.hospital_location, s.last_updated_on,
    list_position(s.header, 'description') AS description_pos,
    list_position(s.header, 'code|1') AS code_1_pos,
    list_position(s.header, 'code|1|type') AS code_1_type_pos,
    list_position(s.header, 'code|2') AS code_2_pos,
    list_position(s.header, 'code|2|type') AS code_2_type_pos,
    list_position(s.header, 'setting') AS setting_pos,
    list_position(s.header, 'standard_charge|gross') AS standard_charge_gross_pos,
    list_position(s.header, 'standard_charge|discounted_cash') AS standard_charge_discounted_cash_pos,
    list_position(s.header, 'standard_charge|min') AS standard_charge_min_pos,
    list_position(s.header, 'standard_charge|max') AS standard_charge_max_pos,
    list_position(s.header, 'additional_generic_notes') AS additional_generic_notes_pos
  FROM source_files s WHERE s.layout = 'wide' AND s.header IS NOT NULL
),
wide_rec AS (
  SELECT r.cells, b.* FROM wide_charge_rows r JOIN wide_base b ON r.file_path = b.file_path
)"""


def cell(pos: str, cells: str = "w.cells") -> str:
    return f"nullif({cells}[{pos}], '')"


_BASE = [
    "description", "code_1", "code_1_type", "code_2", "code_2_type", "setting", "standard_charge_gross",
    "standard_charge_discounted_cash", "standard_charge_min", "standard_charge_max", "additional_generic_notes",
]
_ATTRS = [
    "negotiated_dollar", "negotiated_percentage", "negotiated_algorithm", "methodology", "estimated_amount",
    "additional_payer_notes",
]
_WIDE_BASE_CELLS = ", ".join(f"{cell('w.' + c + '_pos')} AS {c}" for c in _BASE)
_WIDE_ATTR_CELLS = ", ".join(f"{cell('g.' + a + '_pos')} AS {a}" for a in _ATTRS)

WIDE_GROUP_ROWS_SQL = f"""
WITH {WIDE_PLAN_CTES},
x AS (
  SELECT w.file_path, w.hospital_name, w.hospital_location, w.last_updated_on, {_WIDE_BASE_CELLS},
         g.payer, g.plan, g.gpos, {_WIDE_ATTR_CELLS}
  FROM wide_rec w JOIN wide_groups g ON w.file_path = g.file_path
)
"""

_WIDE_CODE, _WIDE_COND = cpt_of((1, 2), prefix="")
WIDE_ROWS_SQL = (
    WIDE_GROUP_ROWS_SQL
    + f"""
SELECT file_path, hospital_name, hospital_location, last_updated_on, description, {_WIDE_CODE} AS cpt_code,
       setting, payer AS payer_name, plan AS plan_name, standard_charge_gross, standard_charge_discounted_cash,
       negotiated_dollar AS standard_charge_negotiated_dollar,
       negotiated_percentage AS standard_charge_negotiated_percentage,
       negotiated_algorithm AS standard_charge_negotiated_algorithm, estimated_amount,
       methodology AS standard_charge_methodology, standard_charge_min, standard_charge_max
FROM x WHERE {_WIDE_COND}
"""
)


def _typed_select(alias: str, text_measures: bool) -> str:
    cols = []
    for c in CANONICAL:
        if c in MEASURES and text_measures:
            cols.append(f"{num(alias + '.' + c)} AS {c}")
        elif c in MEASURES:
            cols.append(f"CAST({alias}.{c} AS DOUBLE) AS {c}")
        else:
            cols.append(f"{alias}.{c}")
    return ", ".join(cols)


SILVER_SQL = f"""
SELECT {_typed_select('a', True)} FROM ({TALL_ROWS_SQL}) a
UNION ALL SELECT {_typed_select('b', False)} FROM ({TYPED_ROWS_SQL}) b
UNION ALL SELECT {_typed_select('c', True)} FROM ({WIDE_ROWS_SQL}) c
UNION ALL SELECT {_typed_select('d', False)} FROM ({LABELLED_ROWS_SQL}) d
UNION ALL SELECT {_typed_select('e', False)} FROM ({DOCUMENT_ROWS_SQL}) e
"""


def _trimmed_silver() -> str:
    cols = [f"trim({c}) AS {c}" if c in TEXT_COLUMNS else c for c in CANONICAL]
    return f"SELECT {', '.join(cols)} FROM ({SILVER_SQL})"


STAGE_SQL = f"""
SELECT DISTINCT file_path, {title('hospital_name')} AS hospital_name,
       {norm_addr('hospital_location')} AS hospital_location,
       strftime({pdate('last_updated_on')}, '%Y-%m-%d') AS last_updated_on,
       description, cpt_code, setting, {payer_std('payer_name')} AS payer_name, plan_name,
       {", ".join(PRICES)}, {addr_parts('hospital_location')}
FROM ({_trimmed_silver()})
"""

STAGE_WITH_ARRIVAL_SQL = f"""
SELECT st.*, s.received_at FROM ({STAGE_SQL}) st LEFT JOIN source_files s ON st.file_path = s.file_path
"""

FILLED_SQL = f"""
SELECT DISTINCT {", ".join(
    f"coalesce({payer_std('payer_name', titled=False)}, 'NA') AS payer_name" if c == "payer_name"
    else (f"coalesce({c}, 0.0) AS {c}" if c in MEASURES else f"coalesce({c}, 'NA') AS {c}")
    for c in CANONICAL)}
FROM ({_trimmed_silver()})
"""

GUARDED_SQL = f"""
SELECT DISTINCT {", ".join(
    "CASE WHEN regexp_full_match(last_updated_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(last_updated_on, '%Y-%m-%d') AS DATE) END AS last_updated_on" if c == "last_updated_on"
    else f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}" if c in MEASURES
    else "coalesce(payer_name, 'Unknown') AS payer_name" if c == "payer_name"
    else "coalesce(plan_name, 'Unknown') AS plan_name" if c == "plan_name"
    else "coalesce(standard_charge_methodology, 'Not Provided') AS standard_charge_methodology"
    if c == "standard_charge_methodology" else c
    for c in CANONICAL)}
FROM ({_trimmed_silver()})
"""

BACKFILL_SQL = f"""
SELECT {", ".join(f"{pdate('last_updated_on')} AS last_updated_on" if c == "last_updated_on" else c for c in CANONICAL)}
FROM ({FILLED_SQL})
"""

_TALL_MEASURE_HEADERS = [
    ("standard_charge|gross", "standard_charge_gross"),
    ("standard_charge|discounted_cash", "standard_charge_discounted_cash"),
    ("standard_charge|negotiated_dollar", "standard_charge_negotiated_dollar"),
    ("standard_charge|negotiated_percentage", "standard_charge_negotiated_percentage"),
    ("estimated_amount", "estimated_amount"),
    ("standard_charge|min", "standard_charge_min"),
    ("standard_charge|max", "standard_charge_max"),
]
_TALL_ANY_CODE, _ = cpt_of(range(1, 5))

QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT r.file_path, {_TALL_ANY_CODE} AS cpt_code, '{h}' AS column_name, r.{c} AS raw_value "
    f"FROM tall_charge_rows r WHERE r.{c} IS NOT NULL AND NOT {is_num('r.' + c)}"
    for h, c in _TALL_MEASURE_HEADERS
)

TALL_COLUMNS = [
    "file_path", "description", "code_1", "code_1_type", "code_2", "code_2_type", "code_3", "code_3_type",
    "code_4", "code_4_type", "setting", "drug_unit_of_measurement", "drug_type_of_measurement",
    "standard_charge_gross", "standard_charge_discounted_cash", "payer_name", "plan_name", "modifiers",
    "standard_charge_negotiated_dollar", "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm", "estimated_amount", "standard_charge_methodology",
    "standard_charge_min", "standard_charge_max", "additional_generic_notes",
]

DROP_DUPLICATES_SQL = """
SELECT file_path, description, code_1, code_2, code_3, payer_name, plan_name, setting,
       standard_charge_gross, standard_charge_negotiated_dollar, CAST(count(*) AS BIGINT) AS n_copies
FROM tall_charge_rows GROUP BY ALL
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(TALL_COLUMNS)).replace(
    "FROM tall_charge_rows", "FROM tall_charge_rows"
)

TRIM_TEXT_SQL = """
SELECT trim(file_path) AS file_path, trim(description) AS description, trim(setting) AS setting,
       trim(payer_name) AS payer_name, trim(plan_name) AS plan_name,
       trim(standard_charge_gross) AS standard_charge_gross, trim(code_3_type) AS code_3_type
FROM typed_charge_rows
"""

TITLE_CASE_NAMES_SQL = f"""
SELECT hospital_name, {title('trim(hospital_name)')} AS title_name
FROM (SELECT DISTINCT hospital_name FROM source_files WHERE hospital_name IS NOT NULL)
"""

CAST_MEASURES_SQL = f"""
SELECT file_path, description, {", ".join(num(c) + " AS " + c for c in MEASURES)} FROM tall_charge_rows
"""

UPDATE_DATES_SQL = f"""
SELECT file_id, last_updated_on, {pdate('last_updated_on')} AS updated_date,
       strftime({pdate('last_updated_on')}, '%Y-%m-%d') AS updated_text
FROM source_files
"""

STANDARD_PAYERS_SQL = f"""
SELECT payer_name, {payer_std('payer_name')} AS standard_payer FROM (SELECT DISTINCT payer_name FROM tall_charge_rows)
"""

NORMALIZED_ADDRESSES_SQL = f"""
SELECT hospital_location, {norm_addr('hospital_location')} AS normalized_location
FROM (SELECT DISTINCT hospital_location FROM source_files WHERE hospital_location IS NOT NULL)
"""

SPLIT_ADDRESSES_SQL = f"""
SELECT hospital_location, {addr_parts('hospital_location')}
FROM (SELECT DISTINCT hospital_location FROM source_files WHERE hospital_location IS NOT NULL)
"""

LABELLED_COLUMNS = [
    "file_path", "description", "code", "code_type", "setting", "payer_name", "plan_name", "gross_charge",
    "standard_charge", "charge_percent", "methodology", "min_charge", "max_charge",
]
LABELLED_DOUBLES = ["gross_charge", "standard_charge", "charge_percent", "min_charge", "max_charge"]

FILL_NULLS_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 0.0) AS {c}" if c in LABELLED_DOUBLES else f"coalesce({c}, 'NA') AS {c}" for c in LABELLED_COLUMNS
) + " FROM labelled_charge_rows"

FILL_PLACEHOLDERS_SQL = "SELECT " + ", ".join(
    {"payer_name": "coalesce(payer_name, 'Unknown') AS payer_name",
     "plan_name": "coalesce(plan_name, 'Unknown') AS plan_name",
     "methodology": "coalesce(methodology, 'Not Provided') AS methodology"}.get(c, c)
    for c in LABELLED_COLUMNS
) + " FROM labelled_charge_rows"

NULL_NEGATIVES_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}" if c in LABELLED_DOUBLES else c for c in LABELLED_COLUMNS
) + " FROM labelled_charge_rows"

STAMP_INGESTION_SQL = """
SELECT file_path, description, payer_name, standard_charge_gross,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS ingested_on
FROM typed_charge_rows
"""

RENAME_HEADERS_SQL = """
SELECT file_id, CAST(pos AS INTEGER) AS position, original,
       regexp_replace(regexp_replace(lower(replace(original, '|', '_')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')
         AS safe_name
FROM (SELECT file_id, unnest(header) AS original, generate_subscripts(header, 1) AS pos
      FROM source_files WHERE header IS NOT NULL)
"""

_SLOT = "(CASE " + " ".join(f"WHEN code_{i}_type = 'CPT' THEN {i}" for i in range(1, 5)) + " END)"
SELECT_CPT_SQL = f"""
SELECT file_path, description, {cpt_of(range(1, 5), prefix='')[0]} AS cpt_code, CAST({_SLOT} AS INTEGER) AS cpt_slot,
       payer_name, plan_name, standard_charge_gross
FROM tall_charge_rows WHERE {_SLOT} IS NOT NULL
"""

REQUIRE_PRESENT_SQL = f"""
SELECT file_path, description, {num('standard_charge_gross')} AS standard_charge_gross,
       {num('standard_charge_negotiated_dollar')} AS standard_charge_negotiated_dollar,
       {num('estimated_amount')} AS estimated_amount
FROM tall_charge_rows WHERE {num('standard_charge_negotiated_dollar')} IS NOT NULL
"""

_LAYOUT_COUNTS = """
SELECT file_path, 'tall' AS layout, count(*) AS n FROM tall_charge_rows GROUP BY 1
UNION ALL SELECT file_path, 'typed', count(*) FROM typed_charge_rows GROUP BY 1
UNION ALL SELECT file_path, 'wide', count(*) FROM wide_charge_rows GROUP BY 1
UNION ALL SELECT file_path, 'labelled', count(*) FROM labelled_charge_rows GROUP BY 1
UNION ALL SELECT file_path, 'json', sum(coalesce(len(standard_charge_information), 0)) FROM charge_documents GROUP BY 1
"""

FILE_METADATA_SQL = f"""
SELECT s.file_id, s.file_path, s.layout, s.received_at, s.hospital_name, s.last_updated_on, s.version,
       s.hospital_location, CAST(len(s.header) AS INTEGER) AS header_width,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_records
FROM source_files s LEFT JOIN ({_LAYOUT_COUNTS}) c ON s.file_path = c.file_path AND s.layout = c.layout
"""

_MATCH = "trim(regexp_replace(lower({}), '[^a-z0-9]+', ' ', 'g'))"
ENABLED_SOURCES_SQL = f"""
WITH m AS (
  SELECT {_MATCH.format('HospitalName')} AS hospital_key,
         coalesce(bool_or(lower(trim(Run)) = 'true'), false) AS enabled
  FROM hospital_manifest GROUP BY 1
), f AS (
  SELECT {_MATCH.format('hospital_name')} AS hospital_key, count(*) AS n_files
  FROM source_files WHERE hospital_name IS NOT NULL GROUP BY 1
)
SELECT m.hospital_key, m.enabled, CAST(coalesce(f.n_files, 0) AS BIGINT) AS n_files,
       CASE WHEN NOT m.enabled THEN 'skipped' WHEN coalesce(f.n_files, 0) = 0 THEN 'no_files' ELSE 'loaded' END AS status
FROM m LEFT JOIN f ON m.hospital_key = f.hospital_key
"""

REPLACE_PARTITIONS_SQL = f"""
WITH s AS (
  SELECT x.*, sf.received_at FROM ({SILVER_SQL}) x LEFT JOIN source_files sf ON x.file_path = sf.file_path
), a AS (SELECT * FROM s WHERE coalesce(received_at < {CUTOFF}, false)),
b AS (SELECT * FROM s WHERE NOT coalesce(received_at < {CUTOFF}, false))
SELECT hospital_name AS partition_key, {", ".join(CANONICAL)} FROM b
UNION ALL
SELECT hospital_name AS partition_key, {", ".join(CANONICAL)} FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.hospital_name IS NOT DISTINCT FROM a.hospital_name)
"""

DENSE_IDS_SQL = f"""
SELECT CAST(1000 + row_number() OVER (ORDER BY hospital_name NULLS FIRST, cpt_code NULLS FIRST,
       description NULLS FIRST) AS BIGINT) AS code_id, hospital_name, cpt_code, description
FROM (SELECT DISTINCT hospital_name, cpt_code, description FROM ({STAGE_SQL}))
"""

_HASH = "sha256(coalesce({0}, '\\N') || '||' || coalesce({1}, '\\N') || '||' || coalesce({2}, '\\N'))"
HASH_KEYS_SQL = f"""
SELECT hospital_name, payer_name, plan_name, {_HASH.format('hospital_name', 'payer_name', 'plan_name')} AS key_hex
FROM (SELECT DISTINCT hospital_name, payer_name, plan_name FROM ({STAGE_SQL}))
"""

HASH_KEYS_LONG_SQL = f"""
SELECT hospital_name, payer_name, plan_name,
       CAST(('0x' || substr({_HASH.format('hospital_name', 'payer_name', 'plan_name')}, 1, 15)) AS BIGINT) AS key_long
FROM (SELECT DISTINCT hospital_name, payer_name, plan_name FROM ({STAGE_SQL}))
"""

KEEP_FIRST_SQL = f"""
SELECT hospital_name, cpt_code, payer_name, plan_name, setting, standard_charge_gross,
       standard_charge_negotiated_dollar, standard_charge_negotiated_percentage, estimated_amount, description, file_path
FROM (
  SELECT *, row_number() OVER (PARTITION BY hospital_name, cpt_code, payer_name, plan_name, setting
     ORDER BY standard_charge_gross ASC NULLS LAST, standard_charge_negotiated_dollar ASC NULLS LAST,
              standard_charge_negotiated_percentage ASC NULLS LAST, estimated_amount ASC NULLS LAST,
              description ASC NULLS LAST, file_path ASC NULLS LAST) AS rn
  FROM ({STAGE_SQL})
) WHERE rn = 1
"""

_NS = " AND ".join(f"e.{c} IS NOT DISTINCT FROM i.{c}" for c in ["hospital_name", "cpt_code", "payer_name", "plan_name", "standard_charge_min"])
NEW_ROWS_SQL = f"""
WITH s AS ({STAGE_WITH_ARRIVAL_SQL}),
e AS (SELECT * FROM s WHERE coalesce(received_at < {CUTOFF}, false)),
i AS (SELECT * FROM s WHERE NOT coalesce(received_at < {CUTOFF}, false))
SELECT hospital_name, cpt_code, payer_name, plan_name, standard_charge_min FROM i
WHERE NOT EXISTS (SELECT 1 FROM e WHERE {_NS})
"""

_PLAN_DIM_A = f"""
SELECT CAST(row_number() OVER (ORDER BY payer_name NULLS FIRST, plan_name NULLS FIRST) AS BIGINT) AS plan_id,
       payer_name, plan_name
FROM (SELECT DISTINCT payer_name, plan_name FROM s WHERE coalesce(received_at < {CUTOFF}, false))
"""

RESOLVE_KEYS_SQL = f"""
WITH s AS ({STAGE_WITH_ARRIVAL_SQL}), d AS ({_PLAN_DIM_A})
SELECT d.plan_id, s.hospital_name, s.cpt_code, s.payer_name, s.plan_name, s.standard_charge_negotiated_dollar
FROM s LEFT JOIN d ON s.payer_name IS NOT DISTINCT FROM d.payer_name AND s.plan_name IS NOT DISTINCT FROM d.plan_name
"""

UPSERT_DIMENSION_SQL = f"""
WITH s AS ({STAGE_WITH_ARRIVAL_SQL}), a AS ({_PLAN_DIM_A}),
b AS (
  SELECT DISTINCT payer_name, plan_name FROM s x
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.payer_name IS NOT DISTINCT FROM x.payer_name
                                      AND a.plan_name IS NOT DISTINCT FROM x.plan_name)
)
SELECT plan_id, payer_name, plan_name FROM a
UNION ALL
SELECT CAST((SELECT count(*) FROM a) + row_number() OVER (ORDER BY payer_name NULLS FIRST, plan_name NULLS FIRST) AS BIGINT),
       payer_name, plan_name FROM b
"""

_FACT_COLS = ["hospital_name", "cpt_code", "payer_name", "plan_name", "standard_charge_negotiated_dollar"]
_FACT_ORDER = ", ".join(c + " NULLS FIRST" for c in _FACT_COLS)
_FACT_NS = " AND ".join(f"a.{c} IS NOT DISTINCT FROM x.{c}" for c in _FACT_COLS)
APPEND_FACTS_SQL = f"""
WITH s AS ({STAGE_WITH_ARRIVAL_SQL}),
a AS (
  SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER}) AS BIGINT) AS fact_id, *
  FROM (SELECT DISTINCT {", ".join(_FACT_COLS)} FROM s WHERE coalesce(received_at < {CUTOFF}, false))
),
b AS (
  SELECT DISTINCT {", ".join(_FACT_COLS)} FROM s x WHERE NOT EXISTS (SELECT 1 FROM a WHERE {_FACT_NS})
)
SELECT fact_id, {", ".join(_FACT_COLS)} FROM a
UNION ALL
SELECT CAST((SELECT count(*) FROM a) + row_number() OVER (ORDER BY {_FACT_ORDER}) AS BIGINT), {", ".join(_FACT_COLS)} FROM b
"""

_MKEY = ["hospital_name", "cpt_code", "payer_name", "plan_name"]
_MKEY_ORDER = ", ".join(c + " NULLS FIRST" for c in _MKEY)
_MKEY_NS = " AND ".join(f"t.{c} IS NOT DISTINCT FROM x.{c}" for c in _MKEY)


def _reduced(cond: str) -> str:
    return f"""
  SELECT {", ".join(_MKEY)}, standard_charge_gross, standard_charge_negotiated_dollar FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(_MKEY)}
      ORDER BY standard_charge_gross ASC NULLS LAST, standard_charge_negotiated_dollar ASC NULLS LAST) AS rn
    FROM s WHERE {cond}
  ) WHERE rn = 1"""


_EARLY = f"coalesce(received_at < {CUTOFF}, false)"
MERGE_INSERT_SQL = f"""
WITH s AS ({STAGE_WITH_ARRIVAL_SQL}),
t AS ({_reduced(_EARLY)}),
src AS ({_reduced("NOT " + _EARLY)})
SELECT *, 'target' AS origin FROM t
UNION ALL
SELECT *, 'source' AS origin FROM src x WHERE NOT EXISTS (SELECT 1 FROM t WHERE {_MKEY_NS})
"""

MERGE_UPSERT_SQL = f"""
WITH s AS ({STAGE_WITH_ARRIVAL_SQL}),
t AS (SELECT CAST(row_number() OVER (ORDER BY {_MKEY_ORDER}) AS BIGINT) AS row_id, * FROM ({_reduced(_EARLY)})),
src AS ({_reduced("NOT " + _EARLY)})
SELECT t.row_id, x.hospital_name, x.cpt_code, x.payer_name, x.plan_name, x.standard_charge_gross,
       x.standard_charge_negotiated_dollar
FROM src x JOIN t ON {_MKEY_NS}
UNION ALL
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM src x WHERE {_MKEY_NS})
UNION ALL
SELECT CAST((SELECT max(row_id) FROM t) + row_number() OVER (ORDER BY {_MKEY_ORDER}) AS BIGINT), *
FROM src x WHERE NOT EXISTS (SELECT 1 FROM t WHERE {_MKEY_NS})
"""

PLAN_DIMENSION_SQL = f"""
WITH s AS ({STAGE_SQL}),
p AS (SELECT CAST(row_number() OVER (ORDER BY payer_name NULLS FIRST) AS BIGINT) AS payer_id, payer_name
      FROM (SELECT DISTINCT payer_name FROM s)),
pl AS (SELECT DISTINCT payer_name, plan_name FROM s)
SELECT CAST(row_number() OVER (ORDER BY p.payer_id NULLS FIRST, pl.plan_name NULLS FIRST) AS BIGINT) AS plan_id,
       pl.plan_name, p.payer_id, pl.payer_name
FROM pl JOIN p ON pl.payer_name IS NOT DISTINCT FROM p.payer_name
"""

APPEND_NEW_COLUMNS_SQL = f"""
SELECT t.file_path, t.hospital_name, t.cpt_code, t.payer_name, t.plan_name, t.standard_charge_gross,
       t.standard_charge_negotiated_dollar,
       CASE WHEN coalesce(s.received_at < {CUTOFF}, false) THEN NULL ELSE s.received_at END AS received_at
FROM ({TALL_ROWS_SQL}) t JOIN source_files s ON t.file_path = s.file_path
"""

STREAM_TALL_SQL = f"""
SELECT s.received_at, t.* FROM ({TALL_ROWS_SQL}) t JOIN source_files s ON t.file_path = s.file_path
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) FILTER (WHERE trim({c}) = '') AS BIGINT) AS empty_count, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM tall_charge_rows"
    for c in TALL_COLUMNS
)


def _dup_counts(table: str) -> str:
    return (
        f"SELECT file_path, '{table}' AS source_table, CAST(sum(n) AS BIGINT) AS n_rows, "
        f"CAST(count(*) AS BIGINT) AS n_distinct, CAST(sum(n) - count(*) AS BIGINT) AS n_repeated "
        f"FROM (SELECT file_path, count(*) AS n FROM {table} GROUP BY ALL_COLUMNS_{table}) GROUP BY file_path"
    )


TYPED_COLUMNS = [
    "file_path", "description", "code_1", "code_1_type", "code_2", "code_2_type", "code_3", "code_3_type",
    "modifiers", "setting", "drug_unit_of_measurement", "drug_type_of_measurement", "standard_charge_gross",
    "standard_charge_discounted_cash", "payer_name", "plan_name", "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage", "standard_charge_negotiated_algorithm", "estimated_amount",
    "standard_charge_methodology", "standard_charge_min", "standard_charge_max",
]
DUPLICATE_COUNTS_SQL = " UNION ALL ".join(
    _dup_counts(t).replace(f"ALL_COLUMNS_{t}", ", ".join(cols))
    for t, cols in [
        ("tall_charge_rows", TALL_COLUMNS),
        ("typed_charge_rows", TYPED_COLUMNS),
        ("labelled_charge_rows", LABELLED_COLUMNS),
    ]
)

DESCRIBE_MEASURES_SQL = f"WITH s AS ({SILVER_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS measure, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM s"
    for c in MEASURES
)

DISTINCT_SETTINGS_SQL = """
SELECT setting, CAST(count(*) OVER () AS BIGINT) AS n_distinct FROM (SELECT DISTINCT setting FROM tall_charge_rows)
"""

PAYER_VALUE_COUNTS_SQL = """
SELECT payer_name, CAST(count(*) AS BIGINT) AS n_rows, count(*) / (SELECT count(*) FROM tall_charge_rows) AS share
FROM tall_charge_rows GROUP BY payer_name
"""

_LAYOUT_TABLES = [
    ("tall_charge_rows", "tall"), ("typed_charge_rows", "typed"), ("wide_charge_rows", "wide"),
    ("labelled_charge_rows", "labelled"), ("charge_documents", "json"),
]
MISSING_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, file_path, 'orphan_records' AS problem, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM {t} r WHERE NOT EXISTS (SELECT 1 FROM source_files s WHERE s.file_path = r.file_path AND s.layout = '{l}') "
    f"GROUP BY file_path "
    f"UNION ALL SELECT '{t}', s.file_path, 'file_without_records', CAST(0 AS BIGINT) FROM source_files s "
    f"WHERE s.layout = '{l}' AND NOT EXISTS (SELECT 1 FROM {t} r WHERE r.file_path = s.file_path)"
    for t, l in _LAYOUT_TABLES
)

_TALL_STD = "['" + "', '".join(
    ["description", "code|1", "code|1|type", "code|2", "code|2|type", "code|3", "code|3|type", "code|4",
     "code|4|type", "setting", "drug_unit_of_measurement", "drug_type_of_measurement", "standard_charge|gross",
     "standard_charge|discounted_cash", "payer_name", "plan_name", "modifiers", "standard_charge|negotiated_dollar",
     "standard_charge|negotiated_percentage", "standard_charge|negotiated_algorithm", "estimated_amount",
     "standard_charge|methodology", "standard_charge|min", "standard_charge|max", "additional_generic_notes"]
) + "']"
_TYPED_STD = "['" + "', '".join([c for c in TYPED_COLUMNS if c != "file_path"]) + "']"


def _drift(layout: str, table: str, std: str, measures) -> str:
    parts = []
    for h, c in measures:
        parts.append(
            f"SELECT s.file_id, s.layout, '{h}' AS column_name, coalesce(s.header = {std}, false) AS header_matches, "
            f"CAST((SELECT count(r.{c}) FROM {table} r WHERE r.file_path = s.file_path) AS BIGINT) AS n_values, "
            f"CAST((SELECT count(*) FROM {table} r WHERE r.file_path = s.file_path AND r.{c} IS NOT NULL "
            f"AND NOT {is_num('r.' + c)}) AS BIGINT) AS n_uncastable "
            f"FROM source_files s WHERE s.layout = '{layout}'"
        )
    return " UNION ALL ".join(parts)


SCHEMA_DRIFT_SQL = (
    _drift("tall", "tall_charge_rows", _TALL_STD, _TALL_MEASURE_HEADERS)
    + " UNION ALL "
    + _drift("typed", "typed_charge_rows", _TYPED_STD, [(c, c) for c in MEASURES])
)

_NO_CPT = "NOT coalesce(" + " OR ".join(f"code_{i}_type = 'CPT'" for i in range(1, 5)) + ", false)"
SOURCE_QUALITY_SQL = f"""
WITH d AS (
  SELECT file_path, count(*) AS n FROM tall_charge_rows GROUP BY {", ".join(TALL_COLUMNS)}
), r AS (
  SELECT file_path, count(*) AS n_rows,
         count(*) FILTER (WHERE {_NO_CPT}) AS n_without_cpt,
         count(*) FILTER (WHERE standard_charge_gross IS NOT NULL AND NOT {is_num('standard_charge_gross')}) AS n_bad_gross
  FROM tall_charge_rows GROUP BY file_path
), dd AS (SELECT file_path, count(*) AS n_distinct FROM d GROUP BY file_path)
SELECT s.file_id, s.file_path, CAST(coalesce(r.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(r.n_rows, 0) - coalesce(dd.n_distinct, 0) AS BIGINT) AS n_repeated,
       CAST(coalesce(r.n_without_cpt, 0) AS BIGINT) AS n_without_cpt,
       CAST(coalesce(r.n_bad_gross, 0) AS BIGINT) AS n_bad_gross,
       {pdate('s.last_updated_on')} IS NOT NULL AS date_ok,
       coalesce(s.received_at > (CAST({pdate('s.last_updated_on')} AS TIMESTAMP) AT TIME ZONE 'UTC') + INTERVAL 30 DAY, false) AS late
FROM source_files s LEFT JOIN r ON s.file_path = r.file_path LEFT JOIN dd ON s.file_path = dd.file_path
WHERE s.layout = 'tall'
"""

MELT_SQL = f"""
WITH {WIDE_PLAN_CTES}
SELECT w.file_path, {cell('w.description_pos')} AS description, p.hdr AS payer_col, {cell('p.pos')} AS value
FROM wide_rec w JOIN wide_pcols p ON w.file_path = p.file_path
"""

SPLIT_HEADERS_SQL = f"""
WITH {WIDE_PLAN_CTES}
SELECT DISTINCT hdr AS header, charge_type, payer, plan, attribute FROM wide_pcols
"""

PIVOT_SQL = WIDE_GROUP_ROWS_SQL + f"SELECT file_path, description, payer, plan, {', '.join(_ATTRS)} FROM x"

WIDE_TO_TALL_SQL = f"""
WITH {WIDE_PLAN_CTES}
SELECT w.file_path, {_WIDE_BASE_CELLS}, g.payer, g.plan, {_WIDE_ATTR_CELLS}
FROM wide_rec w LEFT JOIN wide_groups g ON w.file_path = g.file_path
"""

SINGLE_PLAN_SQL = f"""
WITH {WIDE_PLAN_CTES},
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY gpos) AS rn FROM wide_groups
    WHERE lower(regexp_replace(plan, '^[\\[\\] ]+|[\\[\\] ]+$', '', 'g')) = 'commercial'
  ) WHERE rn = 1
),
x AS (
  SELECT w.file_path, w.hospital_name, w.hospital_location, w.last_updated_on, {_WIDE_BASE_CELLS}, {_WIDE_ATTR_CELLS}
  FROM wide_rec w JOIN chosen g ON w.file_path = g.file_path
)
SELECT file_path, hospital_name, hospital_location, last_updated_on, description, {_WIDE_CODE} AS cpt_code, setting,
       'All Payers' AS payer_name, 'All Plans' AS plan_name, standard_charge_gross, standard_charge_discounted_cash,
       negotiated_dollar AS standard_charge_negotiated_dollar,
       negotiated_percentage AS standard_charge_negotiated_percentage,
       negotiated_algorithm AS standard_charge_negotiated_algorithm, estimated_amount,
       methodology AS standard_charge_methodology, standard_charge_min, standard_charge_max
FROM x WHERE {_WIDE_COND}
"""

_DOC_CHARGES = """
SELECT *, unnest(item.standard_charges) AS ch FROM (
  SELECT *, unnest(item.code_information) AS code FROM (
    SELECT d.file_path, d.hospital_name, unnest(d.standard_charge_information) AS item FROM charge_documents d
  )
)
"""

FLATTEN_CHARGES_SQL = f"""
SELECT file_path, hospital_name, item.description AS description, code.code AS code, code.type AS code_type,
       item.drug_information.unit AS drug_unit, item.drug_information.type AS drug_type,
       ch.gross_charge, ch.discounted_cash, ch.minimum, ch.maximum, ch.setting, ch.billing_class,
       ch.additional_generic_notes
FROM ({_DOC_CHARGES})
"""

FLATTEN_RATES_SQL = f"""
SELECT file_path, item.description AS description, code.code AS code, code.type AS code_type, ch.setting AS setting,
       p.payer_name, p.plan_name, p.standard_charge_dollar, p.standard_charge_percentage, p.standard_charge_algorithm,
       p.estimated_amount, p.methodology, p.additional_payer_notes
FROM (SELECT *, unnest(ch.payers_information) AS p FROM ({_DOC_CHARGES}))
"""

FLATTEN_MODIFIERS_SQL = """
SELECT file_path, m.code AS modifier_code, m.description AS modifier_description, p.payer_name, p.plan_name,
       p.description AS payer_description
FROM (SELECT *, unnest(m.modifier_payer_information) AS p
      FROM (SELECT file_path, unnest(modifier_information) AS m FROM charge_documents))
"""

FLATTEN_HOSPITAL_SQL = """
SELECT file_path, hospital_name, location, address, affirmation.confirm_affirmation AS confirm_affirmation,
       license_information.license_number AS license_number, license_information.state AS license_state,
       financial_aid_policy
FROM (SELECT *, unnest(hospital_address) AS address
      FROM (SELECT *, unnest(hospital_location) AS location FROM charge_documents))
"""


def _outer(list_expr: str) -> str:
    return f"unnest(CASE WHEN len({list_expr}) > 0 THEN {list_expr} ELSE [NULL] END)"


FLATTEN_WHOLE_SQL = f"""
SELECT file_path, location, address, m.code AS modifier_code, mp.payer_name AS modifier_payer_name,
       item.description AS description, code.code AS code, code.type AS code_type, ch.setting AS setting,
       ch.gross_charge AS gross_charge, p.payer_name AS payer_name, p.plan_name AS plan_name,
       p.standard_charge_dollar AS standard_charge_dollar, p.standard_charge_percentage AS standard_charge_percentage,
       p.methodology AS methodology
FROM (SELECT *, {_outer('ch.payers_information')} AS p FROM (
 SELECT *, {_outer('item.standard_charges')} AS ch FROM (
  SELECT *, {_outer('item.code_information')} AS code FROM (
   SELECT *, {_outer('standard_charge_information')} AS item FROM (
    SELECT *, {_outer('m.modifier_payer_information')} AS mp FROM (
     SELECT *, {_outer('modifier_information')} AS m FROM (
      SELECT *, {_outer('hospital_address')} AS address FROM (
       SELECT *, {_outer('hospital_location')} AS location FROM charge_documents))))))))
"""

COMBINE_SECTIONS_SQL = f"""
SELECT file_path, item.description AS description, code.code AS code, code.type AS code_type, ch.setting AS setting,
       ch.gross_charge AS gross_charge, ch.discounted_cash AS discounted_cash, p.payer_name AS payer_name,
       p.plan_name AS plan_name, p.standard_charge_dollar AS standard_charge_dollar,
       p.standard_charge_percentage AS standard_charge_percentage, p.methodology AS methodology
FROM (SELECT *, {_outer('ch.payers_information')} AS p FROM ({_DOC_CHARGES}))
"""

# ---------------------------------------------------------------- snowflake

SNOWFLAKE_CTES = f"""
s AS ({STAGE_SQL}),
dh AS (
  SELECT CAST(row_number() OVER (ORDER BY hospital_name NULLS FIRST) AS BIGINT) AS hospital_id, hospital_name,
         hospital_location, last_updated_on
  FROM (SELECT *, row_number() OVER (PARTITION BY hospital_name ORDER BY hospital_location ASC NULLS LAST,
        last_updated_on ASC NULLS LAST) AS rn FROM s) WHERE rn = 1
),
dp AS (SELECT CAST(row_number() OVER (ORDER BY cpt_code NULLS FIRST, description NULLS FIRST) AS BIGINT) AS procedure_id,
              cpt_code, description FROM (SELECT DISTINCT cpt_code, description FROM s)),
dpy AS (SELECT CAST(row_number() OVER (ORDER BY payer_name NULLS FIRST) AS BIGINT) AS payer_id, payer_name
        FROM (SELECT DISTINCT payer_name FROM s)),
dpl AS (SELECT CAST(row_number() OVER (ORDER BY plan_name NULLS FIRST, payer_id NULLS FIRST) AS BIGINT) AS plan_id,
               plan_name, payer_id
        FROM (SELECT DISTINCT s.plan_name, dpy.payer_id FROM s JOIN dpy ON s.payer_name IS NOT DISTINCT FROM dpy.payer_name)),
dst AS (SELECT CAST(row_number() OVER (ORDER BY setting NULLS FIRST) AS BIGINT) AS setting_id, setting
        FROM (SELECT DISTINCT setting FROM s)),
dm AS (SELECT CAST(row_number() OVER (ORDER BY methodology NULLS FIRST) AS BIGINT) AS methodology_id, methodology
       FROM (SELECT DISTINCT standard_charge_methodology AS methodology FROM s)),
k AS (
  SELECT dh.hospital_id, dp.procedure_id, dpl.plan_id, dst.setting_id, dm.methodology_id,
         s.standard_charge_gross AS gross_charge, s.standard_charge_discounted_cash AS discounted_cash,
         s.standard_charge_min AS min_charge, s.standard_charge_max AS max_charge,
         s.standard_charge_negotiated_dollar AS negotiated_dollar,
         s.standard_charge_negotiated_percentage AS negotiated_pct,
         s.standard_charge_negotiated_algorithm AS negotiated_algorithm, s.estimated_amount
  FROM s
  JOIN dh ON s.hospital_name IS NOT DISTINCT FROM dh.hospital_name
  JOIN dp ON s.cpt_code IS NOT DISTINCT FROM dp.cpt_code AND s.description IS NOT DISTINCT FROM dp.description
  JOIN dpy ON s.payer_name IS NOT DISTINCT FROM dpy.payer_name
  JOIN dpl ON s.plan_name IS NOT DISTINCT FROM dpl.plan_name AND dpy.payer_id = dpl.payer_id
  JOIN dst ON s.setting IS NOT DISTINCT FROM dst.setting
  JOIN dm ON s.standard_charge_methodology IS NOT DISTINCT FROM dm.methodology
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY hospital_id, procedure_id, plan_id, setting_id) AS BIGINT) AS fact_id,
         hospital_id, procedure_id, plan_id, setting_id, methodology_id, gross_charge, discounted_cash, min_charge,
         max_charge, negotiated_dollar, negotiated_pct, negotiated_algorithm, estimated_amount
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id, procedure_id, plan_id, setting_id
      ORDER BY methodology_id ASC NULLS LAST, gross_charge ASC NULLS LAST, discounted_cash ASC NULLS LAST,
               min_charge ASC NULLS LAST, max_charge ASC NULLS LAST, negotiated_dollar ASC NULLS LAST,
               negotiated_pct ASC NULLS LAST, negotiated_algorithm ASC NULLS LAST, estimated_amount ASC NULLS LAST) AS rn
    FROM k
  ) WHERE rn = 1
)"""

SNOWFLAKE_FACT_SQL = f"WITH {SNOWFLAKE_CTES} SELECT * FROM fact"

HOSPITAL_SUMMARY_SQL = f"""WITH {SNOWFLAKE_CTES}
SELECT f.hospital_id, dh.hospital_name, CAST(count(*) AS BIGINT) AS num_services, avg(gross_charge) AS avg_gross_charge,
       avg(discounted_cash) AS avg_cash_price, avg(negotiated_dollar) AS avg_negotiated_rate,
       avg(estimated_amount) AS avg_estimated_paid
FROM fact f JOIN dh ON f.hospital_id = dh.hospital_id GROUP BY f.hospital_id, dh.hospital_name
"""

PROCEDURE_SUMMARY_SQL = f"""WITH {SNOWFLAKE_CTES}
SELECT f.procedure_id, dp.cpt_code, dp.description, CAST(count(DISTINCT hospital_id) AS BIGINT) AS num_hospitals_offering,
       avg(gross_charge) AS avg_gross_charge, avg(negotiated_dollar) AS avg_negotiated_rate,
       stddev_samp(negotiated_dollar) AS stddev_negotiated
FROM fact f JOIN dp ON f.procedure_id = dp.procedure_id GROUP BY f.procedure_id, dp.cpt_code, dp.description
"""

PAYER_SUMMARY_SQL = f"""WITH {SNOWFLAKE_CTES}
SELECT dpl.payer_id, dpy.payer_name, dpl.plan_name, CAST(count(DISTINCT hospital_id) AS BIGINT) AS num_hospitals,
       avg(negotiated_dollar) AS avg_negotiated_dollar, avg(negotiated_pct) AS avg_negotiated_pct
FROM fact f JOIN dpl ON f.plan_id = dpl.plan_id JOIN dpy ON dpl.payer_id = dpy.payer_id
GROUP BY dpl.payer_id, dpy.payer_name, dpl.plan_name
"""

HOSPITAL_PROCEDURE_SQL = f"""WITH {SNOWFLAKE_CTES}
SELECT f.hospital_id, f.procedure_id, dh.hospital_name, dp.cpt_code, avg(gross_charge) AS avg_gross_charge,
       avg(negotiated_dollar) AS avg_negotiated_rate
FROM fact f JOIN dh ON f.hospital_id = dh.hospital_id JOIN dp ON f.procedure_id = dp.procedure_id
GROUP BY f.hospital_id, f.procedure_id, dh.hospital_name, dp.cpt_code
"""

SETTING_SUMMARY_SQL = f"""WITH {SNOWFLAKE_CTES}
SELECT f.setting_id, dst.setting, CAST(count(DISTINCT hospital_id) AS BIGINT) AS num_hospitals,
       avg(gross_charge) AS avg_gross_charge, avg(discounted_cash) AS avg_cash_price,
       avg(negotiated_dollar) AS avg_negotiated_rate
FROM fact f JOIN dst ON f.setting_id = dst.setting_id GROUP BY f.setting_id, dst.setting
"""

METHODOLOGY_SUMMARY_SQL = f"""WITH {SNOWFLAKE_CTES}
SELECT f.methodology_id, dm.methodology, CAST(count(*) AS BIGINT) AS num_records,
       avg(negotiated_dollar) AS avg_negotiated_rate, avg(estimated_amount) AS avg_estimated_paid
FROM fact f JOIN dm ON f.methodology_id = dm.methodology_id GROUP BY f.methodology_id, dm.methodology
"""

NEGOTIATED_RATES_SQL = f"""WITH {SNOWFLAKE_CTES}
SELECT CAST(row_number() OVER (ORDER BY negotiated_dollar DESC NULLS LAST, gross_charge DESC NULLS LAST,
       estimated_amount DESC NULLS LAST, setting ASC NULLS LAST) AS INTEGER) AS rank,
       setting, gross_charge, negotiated_dollar, estimated_amount
FROM fact f JOIN dh ON f.hospital_id = dh.hospital_id JOIN dst ON f.setting_id = dst.setting_id
WHERE dh.hospital_name = 'Grand Meridian Health System Medical Center' AND negotiated_dollar IS NOT NULL
ORDER BY rank LIMIT 20
"""

# ------------------------------------------------------------ other analytics

PAYER_RATE_BY_PROCEDURE_SQL = f"""
SELECT cpt_code, payer_name, CAST(count(DISTINCT hospital_name) AS BIGINT) AS n_hospitals,
       CAST(count(*) AS BIGINT) AS n_rates, min(standard_charge_negotiated_dollar) AS min_rate,
       avg(standard_charge_negotiated_dollar) AS avg_rate, max(standard_charge_negotiated_dollar) AS max_rate
FROM ({STAGE_SQL}) WHERE standard_charge_negotiated_dollar IS NOT NULL GROUP BY cpt_code, payer_name
"""

CHARGES_FOR_CODE_SQL = f"""
WITH s AS ({STAGE_SQL}),
c AS (SELECT cpt_code FROM s WHERE cpt_code IS NOT NULL GROUP BY cpt_code ORDER BY count(*) DESC, cpt_code ASC LIMIT 1)
SELECT DISTINCT s.cpt_code, hospital_name, payer_name, plan_name, setting, standard_charge_gross,
       standard_charge_negotiated_dollar
FROM s JOIN c ON s.cpt_code = c.cpt_code
"""

_IK = ["cpt_code", "setting", "payer_name", "plan_name"]
PRICE_CHANGES_SQL = f"""
WITH s AS ({STAGE_WITH_ARRIVAL_SQL}),
r AS (SELECT hospital_name, file_path, {", ".join(_IK)}, min(standard_charge_negotiated_dollar) AS rate
      FROM s GROUP BY hospital_name, file_path, {", ".join(_IK)}),
f AS (SELECT DISTINCT hospital_name, file_path, received_at FROM s),
p AS (SELECT hospital_name, lag(file_path) OVER w AS old_file, file_path AS new_file FROM f
      WINDOW w AS (PARTITION BY hospital_name ORDER BY received_at ASC NULLS FIRST, file_path)),
pairs AS (SELECT * FROM p WHERE old_file IS NOT NULL),
o AS (SELECT pairs.hospital_name, old_file, new_file, {", ".join("r." + c for c in _IK)}, rate
      FROM pairs JOIN r ON r.file_path = pairs.old_file),
n AS (SELECT pairs.hospital_name, old_file, new_file, {", ".join("r." + c for c in _IK)}, rate
      FROM pairs JOIN r ON r.file_path = pairs.new_file),
j AS (
  SELECT coalesce(o.hospital_name, n.hospital_name) AS hospital_name, coalesce(o.old_file, n.old_file) AS old_file,
         coalesce(o.new_file, n.new_file) AS new_file,
         {", ".join(f"CASE WHEN o.new_file IS NOT NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in _IK)},
         o.new_file IS NOT NULL AS in_old, n.new_file IS NOT NULL AS in_new, o.rate AS old_rate, n.rate AS new_rate
  FROM o FULL OUTER JOIN n ON o.new_file = n.new_file AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _IK)}
)
SELECT hospital_name, old_file, new_file, {", ".join(_IK)},
       CASE WHEN in_old AND in_new THEN 'changed' WHEN in_new THEN 'added' ELSE 'removed' END AS change,
       old_rate, new_rate
FROM j WHERE NOT (in_old AND in_new AND old_rate IS NOT DISTINCT FROM new_rate)
"""

_LATEST_COLS = [
    "hospital_name", "cpt_code", "payer_name", "plan_name", "received_at", "last_updated_on", "hospital_location",
    "description", "setting", "standard_charge_gross", "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage", "estimated_amount", "standard_charge_methodology",
]
LATEST_CHARGES_SQL = f"""
SELECT {", ".join(_LATEST_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY hospital_name, cpt_code, payer_name, plan_name
    ORDER BY CAST(last_updated_on AS DATE) DESC NULLS LAST, received_at DESC NULLS LAST,
    {", ".join(c + " ASC NULLS LAST" for c in _LATEST_COLS[6:])}, file_path ASC NULLS LAST,
    standard_charge_discounted_cash ASC NULLS LAST, standard_charge_negotiated_algorithm ASC NULLS LAST,
    standard_charge_min ASC NULLS LAST, standard_charge_max ASC NULLS LAST) AS rn
  FROM ({STAGE_WITH_ARRIVAL_SQL})
) WHERE rn = 1
"""

STREAM_LATEST_SQL = f"""
SELECT hospital_name, cpt_code, payer_name, plan_name, received_at, last_updated_on, standard_charge_gross,
       standard_charge_negotiated_dollar FROM ({LATEST_CHARGES_SQL})
"""

_CHARGE_ID = ["hospital_name", "setting", "cpt_code", "description", "standard_charge_gross",
              "standard_charge_discounted_cash", "standard_charge_methodology", "standard_charge_min", "standard_charge_max"]
_RATE_VALUES = ["payer_name", "plan_name", "standard_charge_negotiated_dollar", "standard_charge_negotiated_percentage",
                "standard_charge_negotiated_algorithm", "estimated_amount"]
_RATED = "(payer_name IS DISTINCT FROM 'Unknown' OR plan_name IS NOT NULL)"
DENORMALIZE_NEGOTIATED_SQL = f"""
SELECT DISTINCT {", ".join(_CHARGE_ID)}, {", ".join(_RATE_VALUES)} FROM ({STAGE_SQL}) WHERE {_RATED}
"""

DENORMALIZE_CHARGES_SQL = f"""
WITH s AS ({STAGE_SQL}),
c AS (SELECT DISTINCT {", ".join(_CHARGE_ID)} FROM s),
r AS (SELECT DISTINCT {", ".join(_CHARGE_ID)}, {", ".join(_RATE_VALUES)} FROM s WHERE {_RATED})
SELECT {", ".join("c." + x for x in _CHARGE_ID)}, {", ".join("r." + x for x in _RATE_VALUES)}
FROM c LEFT JOIN r ON {" AND ".join(f"c.{x} IS NOT DISTINCT FROM r.{x}" for x in _CHARGE_ID)}
"""

_H = "CAST(('0x' || substr(sha256({}), 1, 15)) AS BIGINT)"


def _hash_long(*cols: str) -> str:
    joined = " || '||' || ".join(f"coalesce({c}, '\\N')" for c in cols)
    return _H.format(joined)


_HASH_VALUES = ["standard_charge_gross", "standard_charge_discounted_cash", "standard_charge_negotiated_dollar",
                "standard_charge_negotiated_percentage", "standard_charge_negotiated_algorithm", "estimated_amount"]
HASH_KEYED_SQL = f"""
WITH a AS (
  SELECT *, {_hash_long('hospital_name', 'hospital_location')} AS hospital_id, {_hash_long('payer_name')} AS payer_id
  FROM ({STAGE_SQL})
), b AS (
  SELECT *, {_hash_long('plan_name', 'CAST(payer_id AS VARCHAR)')} AS plan_id,
         {_hash_long('CAST(hospital_id AS VARCHAR)', 'cpt_code', 'setting')} AS charge_id
  FROM a
)
SELECT charge_id, plan_id, hospital_id, payer_id, hospital_name, cpt_code, setting, payer_name, plan_name,
       {", ".join(_HASH_VALUES)}
FROM (SELECT *, row_number() OVER (PARTITION BY charge_id, plan_id
        ORDER BY {", ".join(c + " ASC NULLS LAST" for c in _HASH_VALUES)}) AS rn FROM b) WHERE rn = 1
"""

# ---------------------------------------------------------------- star model


def _two_batch(name: str, id_col: str, first_sql: str, all_sql: str, keys) -> str:
    """CTEs numbering the first batch's keys 1.. and then the unseen keys of all rows after them."""
    order = ", ".join(f"{k} NULLS FIRST" for k in keys)
    ns = " AND ".join(f"x.{k} IS NOT DISTINCT FROM y.{k}" for k in keys)
    return (
        f"{name}_a AS (SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {id_col}, * FROM ({first_sql})),\n"
        f"{name} AS (SELECT * FROM {name}_a UNION ALL "
        f"SELECT CAST((SELECT count(*) FROM {name}_a) + row_number() OVER (ORDER BY {order}) AS BIGINT), * "
        f"FROM ({all_sql}) x WHERE NOT EXISTS (SELECT 1 FROM {name}_a y WHERE {ns}))"
    )


def _first_hospital(src: str) -> str:
    return (
        f"SELECT hospital_name, hospital_location, last_updated_on FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY hospital_name ORDER BY hospital_location ASC NULLS LAST, last_updated_on ASC NULLS LAST) AS rn "
        f"FROM {src}) WHERE rn = 1"
    )


_STAR_ID = ["hospital_id", "code_id", "setting_id", "plan_id", *PRICES]


def _star_facts(src: str) -> str:
    return (
        f"SELECT DISTINCT r.hospital_id, dp.code_id, dset.setting_id, dpl.plan_id, "
        f"{', '.join('r.' + c for c in PRICES)} FROM {src} r "
        f"JOIN dp ON r.hospital_id = dp.hospital_id AND r.cpt_code IS NOT DISTINCT FROM dp.cpt_code "
        f"AND r.description IS NOT DISTINCT FROM dp.description "
        f"JOIN dset ON lower(r.setting) IS NOT DISTINCT FROM dset.setting "
        f"JOIN dpl ON r.payer_name IS NOT DISTINCT FROM dpl.payer_name AND r.plan_name IS NOT DISTINCT FROM dpl.plan_name"
    )


STAR_CTES = f"""
s AS ({STAGE_WITH_ARRIVAL_SQL}),
a AS (SELECT * FROM s WHERE coalesce(received_at < {CUTOFF}, false)),
{_two_batch("dh", "hospital_id", _first_hospital("a"), _first_hospital("s"), ["hospital_name"])},
ra AS (SELECT a.*, dh.hospital_id FROM a JOIN dh ON a.hospital_name IS NOT DISTINCT FROM dh.hospital_name),
rs AS (SELECT s.*, dh.hospital_id FROM s JOIN dh ON s.hospital_name IS NOT DISTINCT FROM dh.hospital_name),
{_two_batch("dp", "code_id", "SELECT DISTINCT hospital_id, cpt_code, description FROM ra",
            "SELECT DISTINCT hospital_id, cpt_code, description FROM rs", ["hospital_id", "cpt_code", "description"])},
{_two_batch("dset", "setting_id", "SELECT DISTINCT lower(setting) AS setting FROM a",
            "SELECT DISTINCT lower(setting) AS setting FROM s", ["setting"])},
{_two_batch("dpl", "plan_id", "SELECT DISTINCT payer_name, plan_name FROM a",
            "SELECT DISTINCT payer_name, plan_name FROM s", ["payer_name", "plan_name"])},
{_two_batch("fact", "charge_id", _star_facts("ra"), _star_facts("rs"), _STAR_ID)},
keyed AS (
  SELECT f.charge_id, f.hospital_id, f.code_id, f.setting_id, f.plan_id, dh.hospital_name, dh.hospital_location,
         dh.last_updated_on, dp.cpt_code, dp.description, dset.setting, dpl.payer_name, dpl.plan_name,
         {", ".join("f." + c for c in PRICES)}
  FROM fact f JOIN dh ON f.hospital_id = dh.hospital_id JOIN dp ON f.code_id = dp.code_id
  JOIN dset ON f.setting_id = dset.setting_id JOIN dpl ON f.plan_id = dpl.plan_id
)"""

STAR_FACT_SQL = f"""WITH {STAR_CTES}
SELECT charge_id, hospital_id, code_id, setting_id, plan_id, hospital_name, cpt_code, description, setting,
       payer_name, plan_name, {", ".join(PRICES)} FROM keyed
"""

STAR_REBUILD_SQL = f"""WITH {STAR_CTES}
SELECT hospital_name, hospital_location, last_updated_on, cpt_code, description, setting, payer_name, plan_name,
       {", ".join(PRICES)} FROM keyed
"""

CHARGES_BY_PAYER_SQL = f"""WITH {STAR_CTES}
SELECT hospital_name, cpt_code, standard_charge_gross, plan_name, payer_name FROM keyed
"""

CASH_GAP_SQL = f"""
SELECT hospital_name, cpt_code, CAST(count(*) AS BIGINT) AS n_rates,
       CAST(count(*) FILTER (WHERE standard_charge_negotiated_dollar - standard_charge_discounted_cash > 0) AS BIGINT)
         AS n_cash_cheaper,
       avg(standard_charge_negotiated_dollar - standard_charge_discounted_cash) AS avg_gap,
       max(standard_charge_negotiated_dollar - standard_charge_discounted_cash) AS max_gap
FROM ({STAGE_SQL})
WHERE standard_charge_discounted_cash IS NOT NULL AND standard_charge_negotiated_dollar IS NOT NULL
GROUP BY hospital_name, cpt_code
"""

PREVIEW_SQL = """
SELECT file_id, file_path, layout, received_at, hospital_name FROM source_files
ORDER BY received_at ASC NULLS LAST, file_id ASC NULLS LAST LIMIT 10
"""

PRICE_RANK_SQL = f"""
SELECT cpt_code, hospital_name, avg_gross_charge, n_rows,
       CAST(rank() OVER (PARTITION BY cpt_code ORDER BY avg_gross_charge) AS INTEGER) AS price_rank,
       CAST(count(*) OVER (PARTITION BY cpt_code) AS BIGINT) AS n_hospitals
FROM (SELECT cpt_code, hospital_name, avg(standard_charge_gross) AS avg_gross_charge, CAST(count(*) AS BIGINT) AS n_rows
      FROM ({STAGE_SQL}) WHERE standard_charge_gross IS NOT NULL GROUP BY cpt_code, hospital_name)
"""

def _double_text(c: str) -> str:
    """A double as text: plain from 1e-3 up to 1e7 (and zero), otherwise mantissa 'E' exponent.

    The scientific mantissa is rounded to 15 significant digits, which is exact for prices but not
    for every double.
    """
    e = f"floor(log10(abs({c})))"
    m = f"CAST(round({c} / pow(10, {e}), 14) AS VARCHAR)"
    sci = f"(CASE WHEN contains({m}, '.') THEN {m} ELSE {m} || '.0' END) || 'E' || CAST(CAST({e} AS BIGINT) AS VARCHAR)"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = 0 OR (abs({c}) >= 1e-3 AND abs({c}) < 1e7) "
        f"THEN CAST({c} AS VARCHAR) ELSE {sci} END"
    )


STRINGIFY_SQL = "SELECT " + ", ".join(
    f"{_double_text(c)} AS {c}" if c in LABELLED_DOUBLES else c for c in LABELLED_COLUMNS
) + " FROM labelled_charge_rows"

SETTING_RATIO_SQL = f"""
WITH h AS (
  SELECT cpt_code, hospital_name, lower(setting) AS s, avg(standard_charge_gross) AS price FROM ({STAGE_SQL})
  WHERE cpt_code IS NOT NULL AND standard_charge_gross IS NOT NULL AND lower(setting) IN ('inpatient', 'outpatient')
  GROUP BY ALL)
SELECT i.cpt_code, i.price AS avg_inpatient, o.price AS avg_outpatient, i.price / nullif(o.price, 0) AS price_ratio
FROM (SELECT cpt_code, avg(price) AS price FROM h WHERE s = 'inpatient' GROUP BY 1) i
JOIN (SELECT cpt_code, avg(price) AS price FROM h WHERE s = 'outpatient' GROUP BY 1) o ON i.cpt_code = o.cpt_code
"""


def _price_level(measure: str) -> str:
    """Per hospital, the mean ratio to the market and the number of services, for one measure."""
    return f"""
SELECT hospital_name, avg(price / market) AS level, count(*) AS n FROM (
  SELECT *, avg(price) OVER service AS market, count(*) OVER service AS hospitals FROM (
    SELECT hospital_name, cpt_code, lower(setting) AS s, avg({measure}) AS price FROM stage
    WHERE cpt_code IS NOT NULL AND {measure} > 0 GROUP BY ALL)
  WINDOW service AS (PARTITION BY cpt_code, s))
WHERE hospitals > 1 GROUP BY 1"""


PRICE_INDEX_SQL = f"""
WITH stage AS ({STAGE_SQL})
SELECT coalesce(g.hospital_name, n.hospital_name) AS hospital_name, g.level AS gross_index, coalesce(g.n, 0) AS n_services,
       n.level AS negotiated_index, coalesce(n.n, 0) AS n_negotiated_services
FROM ({_price_level("standard_charge_gross")}) g
FULL JOIN ({_price_level("standard_charge_negotiated_dollar")}) n
  ON coalesce('=' || g.hospital_name, '') = coalesce('=' || n.hospital_name, '')
"""

_CONTRADICTIONS = {
    "n_cash_above_gross": "standard_charge_discounted_cash > standard_charge_gross",
    "n_below_min": "standard_charge_negotiated_dollar < standard_charge_min",
    "n_above_max": "standard_charge_negotiated_dollar > standard_charge_max",
    "n_min_above_max": "standard_charge_min > standard_charge_max",
    "n_negative": " OR ".join(f"coalesce({m}, 0) < 0" for m in MEASURES),
}
PRICE_CONSISTENCY_SQL = f"""
SELECT file_path, count(*) AS n_rows, {", ".join(f"count(*) FILTER ({c}) AS {n}" for n, c in _CONTRADICTIONS.items())},
       count(*) FILTER ({" OR ".join(f"coalesce({c}, false)" for c in _CONTRADICTIONS.values())}) AS n_contradictory
FROM ({SILVER_SQL}) GROUP BY 1
"""

LATEST_HOSPITAL_SQL = f"""
SELECT hospital_name, hospital_location, hospital_street, hospital_city, hospital_state, hospital_zip, last_updated_on, received_at
FROM ({STAGE_WITH_ARRIVAL_SQL})
QUALIFY row_number() OVER (PARTITION BY hospital_name ORDER BY last_updated_on DESC NULLS LAST, received_at DESC NULLS LAST,
  hospital_location NULLS LAST, hospital_street NULLS LAST, hospital_city NULLS LAST, hospital_state NULLS LAST, hospital_zip NULLS LAST) = 1
"""

PAYER_DISCOUNTS_SQL = f"""
SELECT hospital_name, payer_name, count(*) AS n_rates, count(*) FILTER (standard_charge_negotiated_dollar IS NULL) AS n_from_percentage,
       avg(1 - rate / standard_charge_gross) AS avg_discount
FROM (SELECT *, coalesce(standard_charge_negotiated_dollar, standard_charge_gross * standard_charge_negotiated_percentage / 100) AS rate
      FROM ({STAGE_SQL}))
WHERE standard_charge_gross > 0 AND rate >= 0 GROUP BY 1, 2
"""

DRUG_UNIT_PRICES_SQL = f"""
WITH drugs AS (
  SELECT trim(CASE {" ".join(f"WHEN t.code_{i}_type = 'NDC' THEN t.code_{i}" for i in range(1, 5))} END) AS ndc_code,
         upper(trim(t.drug_type_of_measurement)) AS unit, {_MATCH.format("f.hospital_name")} AS hospital,
         {num("t.standard_charge_gross")} AS gross, {num("t.drug_unit_of_measurement")} AS amount
  FROM tall_charge_rows t JOIN source_files f ON t.file_path = f.file_path WHERE f.hospital_name IS NOT NULL
), own AS (
  SELECT ndc_code, unit, hospital, avg(gross / amount) AS price FROM drugs
  WHERE ndc_code IS NOT NULL AND gross > 0 AND amount > 0 GROUP BY 1, 2, 3
)
SELECT ndc_code, unit, count(*) AS n_hospitals, min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price FROM own GROUP BY 1, 2
"""

_ITEM = "hospital_name, cpt_code, setting, payer_name, plan_name"
PRICE_HISTORY_SQL = f"""
WITH rates AS (
  SELECT {_ITEM}, file_path, CAST(last_updated_on AS DATE) AS updated, received_at, min(standard_charge_negotiated_dollar) AS rate
  FROM ({STAGE_WITH_ARRIVAL_SQL}) GROUP BY ALL
), files AS (
  SELECT file_path, row_number() OVER turn AS place, lead(updated) OVER turn AS until, lead(file_path) OVER turn IS NULL AS latest
  FROM (SELECT DISTINCT hospital_name, file_path, updated, received_at FROM rates)
  WINDOW turn AS (PARTITION BY hospital_name ORDER BY updated NULLS FIRST, received_at NULLS FIRST, file_path)
), alike AS (
  SELECT *, place - row_number() OVER (PARTITION BY {_ITEM}, rate ORDER BY place) AS run FROM rates JOIN files USING (file_path)
)
SELECT {_ITEM}, arg_min(file_path, place) AS first_file, arg_min_null(updated, place) AS valid_from, arg_max_null(until, place) AS valid_to,
       bool_or(latest) AS is_current, rate, count(*) AS n_files
FROM alike GROUP BY {_ITEM}, rate, run
"""

_MERGED_ID = ["kept_hospital", "kept_code", "f.setting_id", "f.plan_id", *["f." + c for c in PRICES]]
MERGE_HOSPITALS_SQL = f"""WITH {STAR_CTES},
h AS (
  SELECT hospital_id, min(hospital_id) OVER (PARTITION BY CASE WHEN form != '' THEN form ELSE '#' || hospital_id END) AS kept_hospital
  FROM (SELECT hospital_id, coalesce({_MATCH.format("hospital_name")}, '') AS form FROM dh)
),
p AS (
  SELECT code_id, kept_hospital, min(code_id) OVER (PARTITION BY kept_hospital, cpt_code, description) AS kept_code
  FROM dp JOIN h USING (hospital_id)
),
m AS (SELECT min(f.charge_id) AS charge_id, {", ".join(_MERGED_ID)} FROM fact f JOIN p ON f.code_id = p.code_id GROUP BY ALL)
SELECT m.charge_id, kept_hospital AS hospital_id, kept_code AS code_id, m.setting_id, m.plan_id, dh.hospital_name, k.cpt_code, k.description,
       k.setting, k.payer_name, k.plan_name, {", ".join("m." + c for c in PRICES)}
FROM m JOIN keyed k ON m.charge_id = k.charge_id JOIN dh ON dh.hospital_id = kept_hospital
"""

_FACT_VALUES = ["hospital_name", "cpt_code", "description", "payer_name", "plan_name", *PRICES]
WITHDRAW_FILES_SQL = f"""WITH {STAR_CTES},
kept AS (
  SELECT DISTINCT {", ".join(_FACT_VALUES)}, lower(setting) AS setting FROM s
  WHERE file_path NOT IN (SELECT file_path FROM source_files WHERE version IS NULL)
)
SELECT charge_id, hospital_id, code_id, setting_id, plan_id, k.hospital_name, k.cpt_code, k.description, k.setting, k.payer_name, k.plan_name,
       {", ".join("k." + c for c in PRICES)}
FROM keyed k SEMI JOIN kept ON {" AND ".join(f"k.{c} IS NOT DISTINCT FROM kept.{c}" for c in [*_FACT_VALUES, "setting"])}
"""

# Reference SQL per query name.
REFERENCE_SQL = {
    "build_price_history": PRICE_HISTORY_SQL,
    "merge_duplicate_hospitals": MERGE_HOSPITALS_SQL,
    "withdraw_source_files": WITHDRAW_FILES_SQL,
    "price_consistency_report": PRICE_CONSISTENCY_SQL,
    "latest_hospital_details": LATEST_HOSPITAL_SQL,
    "ingest_tall_files": TALL_ROWS_SQL,
    "ingest_typed_files": TYPED_ROWS_SQL,
    "ingest_wide_files": WIDE_ROWS_SQL,
    "ingest_labelled_files": LABELLED_ROWS_SQL,
    "ingest_charge_documents": DOCUMENT_ROWS_SQL,
    "build_silver_charges": SILVER_SQL,
    "clean_charges_current": STAGE_SQL,
    "clean_charges_filled": FILLED_SQL,
    "clean_charges_guarded": GUARDED_SQL,
    "backfill_stage_dates": BACKFILL_SQL,
    "quarantine_unparsable_prices": QUARANTINE_SQL,
    "drop_exact_duplicates": DROP_DUPLICATES_SQL,
    "trim_text_columns": TRIM_TEXT_SQL,
    "title_case_names": TITLE_CASE_NAMES_SQL,
    "cast_price_measures": CAST_MEASURES_SQL,
    "normalize_update_dates": UPDATE_DATES_SQL,
    "standardize_payer_names": STANDARD_PAYERS_SQL,
    "normalize_addresses": NORMALIZED_ADDRESSES_SQL,
    "split_addresses": SPLIT_ADDRESSES_SQL,
    "fill_nulls_by_type": FILL_NULLS_SQL,
    "fill_placeholders": FILL_PLACEHOLDERS_SQL,
    "null_negative_prices": NULL_NEGATIVES_SQL,
    "stamp_ingestion_time": STAMP_INGESTION_SQL,
    "rename_header_columns": RENAME_HEADERS_SQL,
    "select_cpt_rows": SELECT_CPT_SQL,
    "require_present_prices": REQUIRE_PRESENT_SQL,
    "read_file_metadata": FILE_METADATA_SQL,
    "run_enabled_sources": ENABLED_SOURCES_SQL,
    "replace_hospital_partitions": REPLACE_PARTITIONS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "duplicate_row_counts": DUPLICATE_COUNTS_SQL,
    "describe_measures": DESCRIBE_MEASURES_SQL,
    "distinct_values": DISTINCT_SETTINGS_SQL,
    "value_counts": PAYER_VALUE_COUNTS_SQL,
    "missing_keys": MISSING_KEYS_SQL,
    "schema_drift_report": SCHEMA_DRIFT_SQL,
    "source_quality_report": SOURCE_QUALITY_SQL,
    "adapt_wide_single_plan": SINGLE_PLAN_SQL,
    "load_snowflake_warehouse": SNOWFLAKE_FACT_SQL,
    "hospital_summary": HOSPITAL_SUMMARY_SQL,
    "procedure_summary": PROCEDURE_SUMMARY_SQL,
    "payer_summary": PAYER_SUMMARY_SQL,
    "hospital_procedure_summary": HOSPITAL_PROCEDURE_SQL,
    "setting_summary": SETTING_SUMMARY_SQL,
    "methodology_summary": METHODOLOGY_SUMMARY_SQL,
    "hospital_negotiated_rates": NEGOTIATED_RATES_SQL,
    "load_latest_charges": LATEST_CHARGES_SQL,
    "denormalize_charges": DENORMALIZE_CHARGES_SQL,
    "denormalize_negotiated_rates": DENORMALIZE_NEGOTIATED_SQL,
    "load_hash_keyed_warehouse": HASH_KEYED_SQL,
    "load_star_warehouse": STAR_FACT_SQL,
    "rebuild_charges_from_star": STAR_REBUILD_SQL,
    "charges_by_payer": CHARGES_BY_PAYER_SQL,
    "preview_rows": PREVIEW_SQL,
    "stringify_columns": STRINGIFY_SQL,
}
