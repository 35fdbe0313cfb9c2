"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one SELECT over the stored tables registered as views under
their table names. The statements restate the rules of the jobs in plain SQL
and serve as an independent check of the Spark plans; they are not used to
compute anything in production.
"""

from __future__ import annotations

from sentinela.schema import SOURCE_COLUMNS

# ---------------------------------------------------------------- fragments


def _strip(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _blank_null(c: str) -> str:
    return f"NULLIF({_strip(c)}, '')"


def _decimal(c: str, t: str = "DECIMAL(18,2)") -> str:
    s = f"replace({c}, ',', '.')"
    return rf"CASE WHEN regexp_full_match({s}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({s} AS {t}) END"


def _issued(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        rf"THEN TRY_CAST({c} AS TIMESTAMP) END"
    )


def _title(c: str) -> str:
    return (
        rf"array_to_string(list_transform(regexp_extract_all({c}, '(\p{{L}}+|\P{{L}}+)'), "
        rf"lambda p: CASE WHEN regexp_matches(p, '^\p{{L}}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')"
    )


def _digits(c: str) -> str:
    return f"length(regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g'))"


def _by_digits(c: str) -> str:
    return f"CASE WHEN {_digits(c)} = 11 THEN 'CPF' WHEN {_digits(c)} = 14 THEN 'CNPJ' ELSE 'Unknown' END"


def _count_char(c: str, ch: str) -> str:
    return f"(length({c}) - length(replace({c}, '{ch}', '')))"


def _cpf_shape(c: str) -> str:
    s = _strip(c)
    return f"(length({s}) = 14 AND {_count_char(s, '.')} = 2 AND {_count_char(s, '-')} = 1)"


def _cnpj_shape(c: str) -> str:
    s = _strip(c)
    return (
        f"(length({s}) = 18 AND {_count_char(s, '.')} = 2 AND {_count_char(s, '/')} = 1 "
        f"AND {_count_char(s, '-')} = 1)"
    )


def _personal(c: str) -> str:
    return f"(length(regexp_replace({c}, '[.\\-/]', '', 'g')) = 11 OR {_digits(c)} = 11)"


def _mask(c: str) -> str:
    return f"CASE WHEN {_personal(c)} THEN {c}[1:3] || '.***.***-' || {c}[-2:] ELSE {c} END"


def _cut(c: str, w: int) -> str:
    return f"CASE WHEN length({c}) > {w} THEN {c}[1:{w}] || '...' ELSE {c} END"


CURATED = f"""
clean AS (
  SELECT id AS source_id,
    {_blank_null('NUM_AUTO_INFRACAO')} AS notice_no,
    {_blank_null('DAT_HORA_AUTO_INFRACAO')} AS issued_text,
    {_blank_null('VAL_AUTO_INFRACAO')} AS amount_text,
    {_blank_null('UF')} AS state,
    {_blank_null('COD_MUNICIPIO')} AS code_text,
    {_blank_null('MUNICIPIO')} AS municipality,
    {_blank_null('TIPO_INFRACAO')} AS infraction_type,
    {_blank_null('GRAVIDADE_INFRACAO')} AS severity,
    {_blank_null('DES_STATUS_FORMULARIO')} AS status,
    {_blank_null('NOME_INFRATOR')} AS offender_name,
    {_blank_null('CPF_CNPJ_INFRATOR')} AS offender_doc,
    {_blank_null('NUM_LATITUDE_AUTO')} AS lat_text,
    {_blank_null('NUM_LONGITUDE_AUTO')} AS lon_text,
    {_blank_null('SIT_CANCELADO')} AS cancelled
  FROM infraction_notices
),
kept AS (
  SELECT * FROM clean WHERE notice_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY notice_no ORDER BY source_id) = 1
),
typed AS (
  SELECT *, {_issued('issued_text')} AS issued_at FROM kept
),
curated AS (
  SELECT notice_no, source_id, CAST(issued_at AS TIMESTAMP) AS issued_at,
    CAST(year(issued_at) AS INTEGER) AS year, CAST(month(issued_at) AS INTEGER) AS month,
    {_decimal('amount_text')} AS amount, state,
    CASE WHEN regexp_full_match(code_text, '[0-9]+') THEN TRY_CAST(code_text AS BIGINT) END AS municipality_code,
    municipality, infraction_type, severity, status, offender_name, offender_doc,
    {_by_digits('offender_doc')} AS doc_type,
    {_decimal('lat_text', 'DOUBLE')} AS lat, {_decimal('lon_text', 'DOUBLE')} AS lon,
    cancelled, (lat_text IS NOT NULL AND lon_text IS NOT NULL) AS has_coordinates
  FROM typed
),
dash AS (SELECT * FROM curated WHERE year IN (2024, 2025))"""

PREPARED = f"""
pfirst AS (
  SELECT * FROM infraction_notices
  QUALIFY row_number() OVER (PARTITION BY NUM_AUTO_INFRACAO ORDER BY id) = 1
),
prepared AS (
  SELECT id AS source_id, NUM_AUTO_INFRACAO AS notice_key, {_decimal('VAL_AUTO_INFRACAO')} AS amount,
    {_by_digits('CPF_CNPJ_INFRATOR')} AS doc_type, {_strip('NOME_INFRATOR')} AS offender_name,
    CPF_CNPJ_INFRATOR AS offender_doc, {_strip('TIPO_INFRACAO')} AS infraction_type,
    {_strip('UF')} AS state, {_strip('MUNICIPIO')} AS municipality, GRAVIDADE_INFRACAO AS severity
  FROM pfirst
)"""


def _with_curated(body: str) -> str:
    return f"WITH {CURATED}\n{body}"


def _with_prepared(body: str) -> str:
    return f"WITH {PREPARED}\n{body}"


def _rank(order: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER)"


# ------------------------------------------------------------ curated jobs

CURATE_NOTICES_SQL = _with_curated(
    "SELECT notice_no, source_id, issued_at, year, month, amount, state, municipality_code, municipality, "
    "infraction_type, severity, status, offender_name, offender_doc, doc_type, lat, lon FROM curated"
)

PREPARE_NOTICES_SQL = _with_prepared("SELECT * FROM prepared")

OVERVIEW_METRICS_SQL = _with_curated(
    "SELECT count(*) AS notices, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount, "
    "count(DISTINCT municipality_code) AS municipalities FROM dash"
)

STATE_COUNTS_SQL = _with_curated(
    f", c AS (SELECT state, count(*) AS notices FROM dash WHERE state IS NOT NULL GROUP BY state)\n"
    f"SELECT {_rank('notices DESC, state')} AS rank, state, notices FROM c ORDER BY notices DESC, state LIMIT 15"
).replace("WITH \n", "WITH ")

MUNICIPALITY_HOTSPOTS_SQL = _with_curated(
    ", c AS (SELECT municipality_code, municipality, state, count(*) AS notices FROM dash "
    "WHERE municipality_code IS NOT NULL AND municipality IS NOT NULL AND state IS NOT NULL "
    "GROUP BY ALL)\n"
    f"SELECT {_rank('notices DESC, municipality_code, municipality, state')} AS rank, municipality_code, "
    f"municipality, state, {_title('municipality')} || ' (' || state || ')' AS label, notices FROM c "
    "ORDER BY notices DESC, municipality_code, municipality, state LIMIT 10"
)

FINES_BY_TYPE_SQL = _with_curated(
    ", c AS (SELECT infraction_type, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM dash "
    "WHERE infraction_type IS NOT NULL AND amount IS NOT NULL GROUP BY infraction_type)\n"
    f"SELECT {_rank('total_amount DESC, infraction_type')} AS rank, infraction_type, "
    f"{_title('infraction_type')} AS label, total_amount FROM c ORDER BY total_amount DESC, infraction_type LIMIT 10"
)

SEVERITY_DISTRIBUTION_SQL = _with_curated(
    ", s AS (SELECT coalesce(severity, 'Sem avaliação feita') AS severity FROM dash),\n"
    "c AS (SELECT severity, count(*) AS notices FROM s GROUP BY severity)\n"
    "SELECT CAST(row_number() OVER (ORDER BY CASE severity WHEN 'Baixa' THEN 0 WHEN 'Média' THEN 1 "
    "WHEN 'Sem avaliação feita' THEN 2 ELSE 3 END, notices DESC, severity) AS INTEGER) AS position, "
    "severity, notices, 100.0 * notices / sum(notices) OVER () AS share FROM c"
)

STATUS_COUNTS_SQL = _with_curated(
    ", c AS (SELECT status, count(*) AS notices FROM dash WHERE status IS NOT NULL GROUP BY status)\n"
    f"SELECT {_rank('notices DESC, status')} AS rank, status, {_title('status')} AS label, notices FROM c "
    "ORDER BY notices DESC, status LIMIT 10"
)

OFFENDER_KIND_COUNTS_SQL = _with_curated(
    f", k AS (SELECT CASE WHEN {_cpf_shape('offender_doc')} THEN 'cpf' WHEN {_cnpj_shape('offender_doc')} "
    "THEN 'cnpj' ELSE 'other' END AS kind FROM dash "
    "WHERE offender_name IS NOT NULL AND offender_doc IS NOT NULL AND amount IS NOT NULL)\n"
    "SELECT count(*) FILTER (WHERE kind = 'cpf') AS cpf_notices, count(*) FILTER (WHERE kind = 'cnpj') "
    "AS cnpj_notices, count(*) FILTER (WHERE kind = 'other') AS unidentified_notices FROM k"
)

FILTER_STATES_SQL = _with_curated("SELECT notice_no, state, year, month FROM curated WHERE state IN ('PA', 'AM')")
FILTER_YEARS_SQL = _with_curated("SELECT notice_no, state, year, month FROM curated WHERE year IN (2024, 2025)")
FILTER_YEAR_RANGE_SQL = _with_curated(
    "SELECT notice_no, state, year, month FROM curated WHERE year BETWEEN 2020 AND 2023"
)
FILTER_PERIODS_SQL = _with_curated(
    "SELECT notice_no, state, year, month FROM curated WHERE year = 2024 AND month BETWEEN 1 AND 12 "
    "OR year = 2025 AND month BETWEEN 1 AND 7"
)
REQUIRE_PRESENT_SQL = _with_curated(
    "SELECT notice_no, offender_name, offender_doc, amount FROM curated "
    "WHERE offender_name IS NOT NULL AND offender_doc IS NOT NULL AND amount > 0"
)
DISTINCT_VALUES_SQL = _with_curated(
    "SELECT CAST(row_number() OVER (ORDER BY state) AS INTEGER) AS position, state AS value "
    "FROM (SELECT DISTINCT state FROM curated WHERE state IS NOT NULL)"
)
MONTHLY_COUNTS_SQL = _with_curated(
    "SELECT year, month, count(*) AS notices FROM curated WHERE year = 2024 GROUP BY year, month"
)


def _top_shape(shape: str, masked: bool) -> str:
    doc = _mask("offender_doc") if masked else "offender_doc"
    return _with_curated(
        ", g AS (SELECT offender_name, offender_doc, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM dash "
        f"WHERE offender_name IS NOT NULL AND offender_doc IS NOT NULL AND amount IS NOT NULL AND {shape} "
        "GROUP BY offender_name, offender_doc),\n"
        "t AS (SELECT * FROM g ORDER BY total_amount DESC, offender_name, offender_doc LIMIT 10)\n"
        f"SELECT {_rank('total_amount DESC, offender_name, offender_doc')} AS rank, offender_name, "
        f"{_cut('offender_name', 40)} AS display_name, {doc} AS document, total_amount, "
        "CAST(sum(total_amount) OVER () AS DECIMAL(28,2)) AS top_total FROM t"
    )


TOP_INDIVIDUALS_SQL = _top_shape(_cpf_shape("offender_doc"), True)
TOP_COMPANIES_SQL = _top_shape(_cnpj_shape("offender_doc"), False)

LOCALIZE_DATES_SQL = _with_curated(
    "SELECT notice_no, coalesce(strftime(issued_at, '%d/%m/%Y'), '-') AS date_text, "
    "coalesce(strftime(issued_at, '%d/%m/%Y %H:%M'), '-') AS datetime_text, "
    "CASE WHEN month IS NULL THEN 'Mês inválido' ELSE ['Janeiro','Fevereiro','Março','Abril','Maio','Junho',"
    "'Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][month] END AS month_name, "
    "CASE WHEN month IS NULL THEN 'M??' ELSE ['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out',"
    "'Nov','Dez'][month] END AS month_short FROM curated"
)

TRUNCATE_LABELS_SQL = _with_curated(
    "SELECT notice_no, CASE WHEN offender_name IS NULL THEN '-' WHEN length(offender_name) > 50 "
    "THEN offender_name[1:47] || '...' ELSE offender_name END AS name_label, "
    "CASE WHEN infraction_type IS NULL THEN '-' WHEN length(infraction_type) > 50 "
    "THEN infraction_type[1:47] || '...' ELSE infraction_type END AS type_label FROM curated"
)

# ----------------------------------------------------------- prepared jobs

COVERAGE_TOTALS_SQL = _with_prepared(
    "SELECT count(*) AS notices, count(DISTINCT state) AS states, count(DISTINCT municipality) AS municipalities "
    "FROM prepared"
)

STATE_SHARES_SQL = _with_prepared(
    ", c AS (SELECT state, count(*) AS notices FROM prepared WHERE state IS NOT NULL GROUP BY state "
    "ORDER BY notices DESC, state LIMIT 10)\n"
    f"SELECT {_rank('notices DESC, state')} AS rank, state, notices, "
    "100.0 * notices / sum(notices) OVER () AS share FROM c"
)

MUNICIPALITY_HOTSPOTS_BY_NAME_SQL = _with_prepared(
    ", c AS (SELECT municipality, state, count(*) AS notices FROM prepared "
    "WHERE municipality IS NOT NULL AND state IS NOT NULL GROUP BY ALL "
    "ORDER BY notices DESC, municipality, state LIMIT 10)\n"
    f"SELECT {_rank('notices DESC, municipality, state')} AS rank, municipality, state, "
    f"{_title('municipality')} || ' (' || state || ')' AS label, notices FROM c"
)

FINE_SHARE_BY_TYPE_SQL = _with_prepared(
    ", g AS (SELECT infraction_type, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM prepared "
    "WHERE infraction_type IS NOT NULL AND infraction_type <> '' AND amount > 0 GROUP BY infraction_type),\n"
    "tot AS (SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) AS grand_total, count(*) AS type_count FROM g),\n"
    "t AS (SELECT * FROM g ORDER BY total_amount DESC, infraction_type LIMIT 10)\n"
    f"SELECT {_rank('total_amount DESC, infraction_type')} AS rank, infraction_type, "
    f"{_title('infraction_type')} AS label, total_amount, "
    "100.0 * CAST(total_amount AS DOUBLE) / CAST(grand_total AS DOUBLE) AS share, grand_total, type_count "
    "FROM t, tot"
)

SEVERITY_DISTRIBUTION_CHAT_SQL = _with_prepared(
    ", s AS (SELECT CASE WHEN severity IS NULL OR severity = '' THEN 'Sem avaliação' ELSE severity END "
    "AS severity FROM prepared),\n"
    "c AS (SELECT severity, count(*) AS notices FROM s GROUP BY severity)\n"
    "SELECT CAST(row_number() OVER (ORDER BY CASE severity WHEN 'Baixa' THEN 0 WHEN 'Média' THEN 1 "
    "WHEN 'Sem avaliação' THEN 2 ELSE 3 END, notices DESC, severity) AS INTEGER) AS position, "
    "severity, notices, 100.0 * notices / sum(notices) OVER () AS share FROM c"
)


def _top_offenders(extra: str) -> str:
    return _with_prepared(
        ", g AS (SELECT offender_name, offender_doc, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount "
        "FROM prepared WHERE offender_name IS NOT NULL AND offender_name <> '' AND offender_doc IS NOT NULL "
        f"AND offender_doc <> '' AND amount > 0 {extra} GROUP BY offender_name, offender_doc),\n"
        "t AS (SELECT * FROM g ORDER BY total_amount DESC, offender_name, offender_doc LIMIT 10)\n"
        f"SELECT {_rank('total_amount DESC, offender_name, offender_doc')} AS rank, offender_name, "
        f"{_title(_cut('offender_name', 50))} AS display_name, {_mask('offender_doc')} AS document, "
        "total_amount, CAST(sum(total_amount) OVER () AS DECIMAL(28,2)) AS top_total FROM t"
    )


TOP_OFFENDERS_SQL = _top_offenders("")
TOP_OFFENDERS_CPF_SQL = _top_offenders("AND doc_type = 'CPF'")
TOP_OFFENDERS_CNPJ_SQL = _top_offenders("AND doc_type = 'CNPJ'")

SEGMENT_TOP_BY_VALUE_SQL = _with_prepared(
    ", seg AS (SELECT * FROM prepared WHERE state = 'PA' AND infraction_type = 'Flora'),\n"
    "g AS (SELECT offender_name, offender_doc, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount "
    "FROM seg WHERE offender_name IS NOT NULL AND offender_doc IS NOT NULL GROUP BY offender_name, offender_doc),\n"
    "t AS (SELECT * FROM g ORDER BY total_amount DESC, offender_name, offender_doc LIMIT 10)\n"
    f"SELECT {_rank('total_amount DESC, offender_name, offender_doc')} AS rank, offender_name, "
    f"{_title(_cut('offender_name', 40))} AS display_name, {_mask('offender_doc')} AS document, "
    "total_amount, CAST(sum(total_amount) OVER () AS DECIMAL(28,2)) AS top_total FROM t"
)

SEGMENT_TOP_BY_COUNT_SQL = _with_prepared(
    ", seg AS (SELECT * FROM prepared WHERE state = 'PA' AND infraction_type = 'Fauna' AND doc_type = 'CPF'),\n"
    "g AS (SELECT offender_name, offender_doc, count(*) AS notices FROM seg "
    "WHERE offender_name IS NOT NULL AND offender_doc IS NOT NULL GROUP BY offender_name, offender_doc),\n"
    "t AS (SELECT * FROM g ORDER BY notices DESC, offender_name, offender_doc LIMIT 10)\n"
    f"SELECT {_rank('notices DESC, offender_name, offender_doc')} AS rank, offender_name, "
    f"{_title(_cut('offender_name', 40))} AS display_name, {_mask('offender_doc')} AS document, notices, "
    "(SELECT count(*) FROM seg) AS segment_rows FROM t"
)

FILTER_SEGMENT_SQL = _with_prepared(
    "SELECT source_id, offender_name, offender_doc, amount FROM prepared "
    "WHERE state = 'PA' AND infraction_type = 'Flora' AND doc_type = 'CNPJ'"
)

# ----------------------------------------------------------- stored rows

_VALID_KEY = f"(NUM_AUTO_INFRACAO IS NOT NULL AND {_strip('NUM_AUTO_INFRACAO')} <> '')"

KEY_AUDIT_SQL = f"""
WITH k AS (SELECT NUM_AUTO_INFRACAO AS key, count(*) AS n FROM infraction_notices WHERE {_VALID_KEY} GROUP BY 1)
SELECT (SELECT count(*) FROM infraction_notices) AS total_records,
  CAST((SELECT coalesce(sum(n), 0) FROM k) AS BIGINT) AS total_collected,
  (SELECT count(*) FROM k) AS unique_infractions,
  (SELECT count(*) FROM k WHERE n > 1) AS duplicated_infractions,
  (SELECT count(*) FROM infraction_notices) - (SELECT count(*) FROM k) AS duplicates,
  CAST((SELECT coalesce(sum(n), 0) FROM k) AS BIGINT) - (SELECT count(*) FROM k) AS true_surplus"""

DUPLICATE_KEYS_SQL = f"""
WITH k AS (SELECT NUM_AUTO_INFRACAO AS notice_key, count(*) AS occurrences FROM infraction_notices
  WHERE {_VALID_KEY} GROUP BY 1 HAVING count(*) > 1 ORDER BY occurrences DESC, notice_key LIMIT 10)
SELECT {_rank('occurrences DESC, notice_key')} AS rank, notice_key, occurrences FROM k"""

QUALITY_PROFILE_SQL = f"""
WITH t AS (SELECT *, {_issued(_strip('DAT_HORA_AUTO_INFRACAO'))} AS issued FROM infraction_notices)
SELECT count(*) AS total_records, count(DISTINCT NUM_AUTO_INFRACAO) AS unique_infractions,
  count(*) FILTER (WHERE NUM_AUTO_INFRACAO IS NULL) AS null_num_auto, 37 AS columns_count,
  CAST(min(issued) AS TIMESTAMP) AS min_issued_at, CAST(max(issued) AS TIMESTAMP) AS max_issued_at,
  count(DISTINCT UF) AS states_count, count(DISTINCT MUNICIPIO) AS municipalities_count,
  count(*) - count(DISTINCT NUM_AUTO_INFRACAO) AS duplicate_records,
  count(*) = count(DISTINCT NUM_AUTO_INFRACAO) AS data_consistency
FROM t"""


def _missing(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count(*) AS total, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE {c} = '') AS empties, count(*) FILTER (WHERE {c} = 'N/A') AS na_text "
        "FROM infraction_notices"
    )


MISSING_VALUE_AUDIT_SQL = "\nUNION ALL\n".join(
    _missing(c) for c in ("UF", "MUNICIPIO", "TIPO_INFRACAO", "VAL_AUTO_INFRACAO", "NOME_INFRATOR", "CPF_CNPJ_INFRATOR")
)

VALUE_FREQUENCIES_SQL = f"""
WITH c AS (SELECT UF AS value, count(*) AS occurrences FROM infraction_notices GROUP BY 1
  ORDER BY occurrences DESC, value NULLS LAST LIMIT 15)
SELECT {_rank('occurrences DESC, value NULLS LAST')} AS rank, value, occurrences FROM c"""

PREVIEW_ROWS_SQL = """
WITH head AS (SELECT * FROM infraction_notices ORDER BY id LIMIT 1000)
SELECT * EXCLUDE (created_at, updated_at) FROM head
QUALIFY row_number() OVER (PARTITION BY NUM_AUTO_INFRACAO ORDER BY id) = 1"""

TYPE_MEASURES_SQL = (
    f"SELECT id, {_decimal(_strip('VAL_AUTO_INFRACAO'))} AS amount, "
    f"{_decimal(_strip('NUM_LATITUDE_AUTO'), 'DOUBLE')} AS lat, "
    f"{_decimal(_strip('NUM_LONGITUDE_AUTO'), 'DOUBLE')} AS lon FROM infraction_notices"
)

TYPE_EVENT_TIME_SQL = f"""
WITH t AS (SELECT id, {_issued(_strip('DAT_HORA_AUTO_INFRACAO'))} AS issued_at FROM infraction_notices)
SELECT id, CAST(issued_at AS TIMESTAMP) AS issued_at, CAST(year(issued_at) AS INTEGER) AS year,
  CAST(month(issued_at) AS INTEGER) AS month FROM t"""

CLASSIFY_DOCUMENTS_SQL = (
    f"SELECT id, {_by_digits('CPF_CNPJ_INFRATOR')} AS by_digits, CASE WHEN {_cpf_shape('CPF_CNPJ_INFRATOR')} "
    f"THEN 'CPF' WHEN {_cnpj_shape('CPF_CNPJ_INFRATOR')} THEN 'CNPJ' ELSE 'Unknown' END AS by_shape "
    "FROM infraction_notices"
)

_DOC = _strip("CPF_CNPJ_INFRATOR")
MASK_OFFENDERS_SQL = (
    f"SELECT id, {_cut('NOME_INFRATOR', 40)} AS name, CASE WHEN {_personal(_DOC)} OR {_cpf_shape(_DOC)} "
    f"THEN {_DOC}[1:3] || '.***.***-' || {_DOC}[-2:] ELSE {_DOC} END AS document FROM infraction_notices"
)


# ------------------------------------------------------- dashboard batch

_REQUEST_NOTICES = """,
req AS (SELECT * FROM dashboard_requests),
cells AS (
  SELECT DISTINCT request_id, states, year, month FROM (
    SELECT r.request_id, r.states, y.year, m.month
    FROM req r, unnest(r.years) AS y(year), range(1, 13) AS m(month) WHERE r.mode = 'simple'
    UNION ALL
    SELECT request_id, states, p.year, unnest(p.months) AS month
    FROM (SELECT request_id, states, unnest(periods) AS p FROM req WHERE mode = 'advanced')
  ) WHERE year IS NOT NULL AND month IS NOT NULL
),
sel AS (
  SELECT DISTINCT c.request_id, n.* FROM cells c JOIN curated n ON n.year = c.year AND n.month = c.month
    AND (len(c.states) = 0 OR list_contains(c.states, n.state))
  WHERE n.issued_at IS NOT NULL
)"""

DASHBOARD_OVERVIEW_BATCH_SQL = _with_curated(
    _REQUEST_NOTICES + "\n"
    "SELECT r.request_id, count(s.notice_no) AS notices, "
    "CAST(coalesce(sum(s.amount), 0) AS DECIMAL(28,2)) AS total_amount, "
    "count(DISTINCT s.municipality_code) AS municipalities FROM req r LEFT JOIN sel s USING (request_id) "
    "GROUP BY r.request_id"
)


def _panel_sql(name: str, keys: str, label: str, value: str, where: str, order: str, k: int | None) -> str:
    ranked = (
        f"SELECT request_id, '{name}' AS panel, CAST(row_number() OVER (PARTITION BY request_id ORDER BY {order}) "
        f"AS INTEGER) AS rank, {label} AS label, CAST({value} AS DECIMAL(28,2)) AS value FROM "
        f"(SELECT request_id, {keys}, count(*) AS notices, sum(amount) AS total_amount FROM sel WHERE {where} "
        f"GROUP BY request_id, {keys})"
    )
    return f"SELECT * FROM ({ranked}) WHERE rank <= {k}" if k else ranked


DASHBOARD_PANELS_BATCH_SQL = _with_curated(
    _REQUEST_NOTICES.replace("WHERE n.issued_at IS NOT NULL", "WHERE n.issued_at IS NOT NULL")
    + ",\nsev AS (SELECT request_id, coalesce(severity, 'Sem avaliação feita') AS severity FROM sel)\n"
    + "\nUNION ALL\n".join([
        _panel_sql("states", "state", "state", "notices", "state IS NOT NULL", "notices DESC, state", 15),
        _panel_sql("types", "infraction_type", _title("infraction_type"), "total_amount",
                   "infraction_type IS NOT NULL AND amount IS NOT NULL", "total_amount DESC, infraction_type", 10),
        "SELECT request_id, 'severity' AS panel, CAST(row_number() OVER (PARTITION BY request_id ORDER BY "
        "CASE severity WHEN 'Baixa' THEN 0 WHEN 'Média' THEN 1 WHEN 'Sem avaliação feita' THEN 2 ELSE 3 END, "
        "notices DESC, severity) AS INTEGER) AS rank, severity AS label, CAST(notices AS DECIMAL(28,2)) AS value "
        "FROM (SELECT request_id, severity, count(*) AS notices FROM sev GROUP BY ALL)",
        _panel_sql("status", "status", _title("status"), "notices", "status IS NOT NULL", "notices DESC, status", 10),
        _panel_sql("municipalities", "municipality_code, municipality, state",
                   f"{_title('municipality')} || ' (' || state || ')'", "notices",
                   "municipality_code IS NOT NULL AND municipality IS NOT NULL AND state IS NOT NULL",
                   "notices DESC, municipality_code, municipality, state", 10),
    ])
)

# ------------------------------------------------------------ change feed

_CHANGES = f"""ch AS (
  SELECT {_blank_null('NUM_AUTO_INFRACAO')} AS notice_no, change_id, changed_at, TP_ULT_ALTERACAO AS change_type,
    {_blank_null('DES_STATUS_FORMULARIO')} AS status, {_decimal(_blank_null('VAL_AUTO_INFRACAO'))} AS amount,
    {_blank_null('GRAVIDADE_INFRACAO')} AS severity, {_blank_null('SIT_CANCELADO')} AS cancelled
  FROM notice_updates
)"""
MERGE_NOTICE_UPDATES_SQL = _with_curated(
    f""",
{_CHANGES},
w AS (
  SELECT * FROM ch WHERE notice_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY notice_no ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(c.notice_no, w.notice_no) AS notice_no,
  CASE WHEN w.change_id IS NOT NULL THEN w.status ELSE c.status END AS status,
  CASE WHEN w.change_id IS NOT NULL THEN w.amount ELSE c.amount END AS amount,
  CASE WHEN w.change_id IS NOT NULL THEN w.severity ELSE c.severity END AS severity,
  CASE WHEN w.change_id IS NOT NULL THEN w.cancelled ELSE c.cancelled END AS cancelled,
  w.change_id AS last_change_id, CAST(w.changed_at AS TIMESTAMP) AS last_changed_at
FROM curated c FULL OUTER JOIN w ON c.notice_no = w.notice_no
WHERE coalesce(w.change_type, '') <> 'EXCLUSAO'"""
)

STREAM_LIVE_METRICS_SQL = f"""
WITH m AS ({MERGE_NOTICE_UPDATES_SQL}), c AS ({CURATE_NOTICES_SQL})
SELECT c.state, count(*) AS notices, CAST(coalesce(sum(m.amount), 0) AS DECIMAL(28,2)) AS total_amount,
  count(DISTINCT c.municipality_code) AS municipalities
FROM m LEFT JOIN c ON m.notice_no = c.notice_no GROUP BY c.state"""

_DIGITS = "regexp_replace(offender_doc, '[^0-9]', '', 'g')"
RESOLVE_OFFENDERS_SQL = _with_curated(
    f""",
n AS (
  SELECT *, lower(strip_accents(regexp_replace(offender_name, '\\s+', ' ', 'g'))) AS match,
    CASE WHEN length({_DIGITS}) IN (11, 14) THEN 'a' || {_DIGITS}
         WHEN offender_doc IS NOT NULL THEN 'b' || offender_doc || chr(10) || coalesce(match, chr(11)) END AS own
  FROM curated WHERE offender_name IS NOT NULL OR offender_doc IS NOT NULL
),
b AS (SELECT match, min(own) AS bearer FROM n WHERE own IS NOT NULL GROUP BY match HAVING count(DISTINCT own) = 1),
r AS (
  SELECT n.*, coalesce(own, bearer, 'c' || n.match) AS who FROM n LEFT JOIN b ON n.match = b.match
),
s AS (SELECT who, offender_name, count(*) AS uses FROM r WHERE offender_name IS NOT NULL GROUP BY ALL),
t AS (SELECT who, offender_name FROM s QUALIFY row_number() OVER (PARTITION BY who ORDER BY uses DESC, offender_name) = 1),
g AS (
  SELECT who, min(source_id) AS offender_id, count(DISTINCT offender_name) AS spellings, count(*) AS notices,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
    min(CASE WHEN who[1] = 'a' THEN {_DIGITS} ELSE offender_doc END) AS document
  FROM r GROUP BY who
)
SELECT offender_id, t.offender_name AS name, {_mask('document')} AS document, spellings, notices, total_amount
FROM g LEFT JOIN t ON g.who = t.who"""
)

# ---------------------------------------------------------- more stored rows

_REPAIR = rf"regexp_replace({_strip('VAL_AUTO_INFRACAO')}, 'R\$|€|£|\s', '', 'g')"
REPAIR_AMOUNTS_SQL = f"""
WITH s AS (SELECT id, {_REPAIR} AS v FROM infraction_notices),
f AS (
  SELECT id, CASE
    WHEN strpos(v, ',') > 0 AND strpos(v, '.') > 0 THEN replace(replace(v, '.', ''), ',', '.')
    WHEN length(v) - length(replace(v, ',', '')) = 1 AND length(split_part(v, ',', 2)) <= 2 THEN replace(v, ',', '.')
    ELSE replace(v, ',', '') END AS x
  FROM s
)
SELECT id, coalesce(CASE WHEN regexp_full_match(x, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(x AS DECIMAL(18,2)) END,
  CAST(0 AS DECIMAL(18,2))) AS amount FROM f"""

_STATES = ", ".join(f"'{s}'" for s in (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA", "PB", "PR", "PE", "PI",
    "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
))
_BLANK = r"(coalesce({c}, '') = '' OR regexp_full_match({c}, '\s*'))"
STANDARDIZE_DIMENSIONS_SQL = f"""
SELECT id,
  CASE WHEN upper({_strip('UF')}) IN ({_STATES}) THEN upper({_strip('UF')}) ELSE 'N/A' END AS state,
  CASE WHEN {_BLANK.format(c='MUNICIPIO')} THEN 'N/A' ELSE array_to_string(list_transform(
    string_split_regex(lower({_strip('MUNICIPIO')}), '\\s+'),
    lambda w, i: CASE WHEN i > 1 AND w IN ('de', 'da', 'do', 'das', 'dos', 'e') THEN w ELSE upper(w[1]) || w[2:] END),
    ' ') END AS municipality,
  CASE WHEN {_BLANK.format(c='NOME_INFRATOR')} THEN 'N/A' ELSE {_title(_strip('NOME_INFRATOR'))} END AS offender
FROM infraction_notices"""

RECONCILE_COUNTS_SQL = f"""
WITH a AS ({KEY_AUDIT_SQL})
SELECT total_records - 21030 AS total_diff, unique_infractions - 21019 AS unique_diff,
  duplicates - 11 AS duplicates_diff, abs(unique_infractions - 21019) <= 10 AS passed,
  100.0 * unique_infractions / 21019 AS accuracy,
  CASE WHEN 100.0 * unique_infractions / 21019 >= 99 THEN 'high'
       WHEN 100.0 * unique_infractions / 21019 >= 95 THEN 'good' ELSE 'low' END AS accuracy_band,
  CASE WHEN abs(unique_infractions - 21019) <= 50 THEN 'minimal'
       WHEN abs(unique_infractions - 21019) <= 500 THEN 'moderate' ELSE 'significant' END AS gap_band
FROM a"""


# ----------------------------------------------------------- localised text


def _swap(x: str) -> str:
    return f"translate({x}, ',.', '.,')"


def _currency(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN 'R$ 0,00' "
        f"WHEN {v} >= 1e9 THEN 'R$ ' || {_swap(f'format(' + chr(39) + '{:,.1f}' + chr(39) + f', {v} / 1e9)')} || ' bi' "
        f"WHEN {v} >= 1e6 THEN 'R$ ' || {_swap(f'format(' + chr(39) + '{:,.1f}' + chr(39) + f', {v} / 1e6)')} || ' mi' "
        f"WHEN {v} >= 1e3 THEN 'R$ ' || {_swap(f'format(' + chr(39) + '{:,.2f}' + chr(39) + f', {v})')} "
        f"ELSE 'R$ ' || replace(format('{{:.2f}}', {v}), '.', ',') END"
    )


def _currency_long(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL OR {v} = 0 THEN 'R$ 0,00' "
        f"WHEN {v} >= 1e9 THEN 'R$ ' || format('{{:.1f}}', {v} / 1e9) || ' bilhões' "
        f"WHEN {v} >= 1e6 THEN 'R$ ' || format('{{:.1f}}', {v} / 1e6) || ' milhões' "
        f"ELSE {_currency(v)} END"
    )


def _compact(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN 'R$ 0' "
        f"WHEN abs({v}) >= 1e9 THEN 'R$ ' || replace(format('{{:.1f}}', {v} / 1e9), '.', ',') || 'B' "
        f"WHEN abs({v}) >= 1e6 THEN 'R$ ' || replace(format('{{:.1f}}', {v} / 1e6), '.', ',') || 'M' "
        f"WHEN abs({v}) >= 1e3 THEN 'R$ ' || format('{{:.0f}}', {v} / 1e3) || 'K' "
        f"ELSE 'R$ ' || format('{{:.0f}}', {v}) END"
    )


def _number(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN '0' WHEN {v} = floor({v}) THEN {_swap(f'format(' + chr(39) + '{:,.0f}' + chr(39) + f', {v})')} "
        f"ELSE {_swap(f'format(' + chr(39) + '{:,.2f}' + chr(39) + f', {v})')} END"
    )


def _large(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN '0' "
        f"WHEN abs({v}) >= 1e9 THEN replace(format('{{:.1f}}', {v} / 1e9), '.', ',') || 'B' "
        f"WHEN abs({v}) >= 1e6 THEN replace(format('{{:.1f}}', {v} / 1e6), '.', ',') || 'M' "
        f"WHEN abs({v}) >= 1e3 THEN replace(format('{{:.1f}}', {v} / 1e3), '.', ',') || 'K' "
        f"ELSE {_number(v)} END"
    )


def _percent(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN '0,0%' ELSE replace(format('{{:.1f}}', CASE WHEN {v} <= 1 THEN {v} * 100 "
        f"ELSE {v} END), '.', ',') || '%' END"
    )


LOCALIZE_AMOUNTS_SQL = _with_curated(
    ", v AS (SELECT notice_no, CAST(amount AS DOUBLE) AS v FROM curated)\n"
    f"SELECT notice_no, {_currency('v')} AS currency, {_currency_long('v')} AS currency_long, "
    f"{_compact('v')} AS compact FROM v"
)

LOCALIZE_NUMBERS_SQL = f"""
WITH shares AS ({FINE_SHARE_BY_TYPE_SQL})
SELECT rank, {_percent('share')} AS share_text, {_large('CAST(total_amount AS DOUBLE)')} AS total_text,
  {_number('CAST(type_count AS DOUBLE)')} AS count_text FROM shares"""

PUBLISH_OFFENDER_REPORT_SQL = _with_curated(
    ", g AS (SELECT offender_name, offender_doc, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM dash "
    "WHERE offender_name IS NOT NULL AND offender_doc IS NOT NULL AND amount > 0 GROUP BY offender_name, offender_doc),\n"
    "t AS (SELECT * FROM g ORDER BY total_amount DESC, offender_name, offender_doc LIMIT 10)\n"
    f"SELECT {_rank('total_amount DESC, offender_name, offender_doc')} AS rank, "
    f"{_title(_cut('offender_name', 50))} AS label, {_mask('offender_doc')} AS document, total_amount, "
    f"{_currency_long('CAST(total_amount AS DOUBLE)')} AS total_text FROM t"
)

# ------------------------------------------------------------- name search

MATCH_NAMES_SUBSTRING_SQL = _with_prepared(
    ", names AS (SELECT offender_name, min(source_id) AS first_seen FROM prepared WHERE offender_name IS NOT NULL "
    "GROUP BY offender_name),\n"
    "m AS (SELECT t.term_id, n.offender_name, row_number() OVER (PARTITION BY t.term_id ORDER BY n.first_seen, "
    "n.offender_name) AS rank FROM search_terms t JOIN names n ON strpos(lower(n.offender_name), lower(t.term)) > 0 "
    "WHERE t.term IS NOT NULL)\n"
    "SELECT term_id, CAST(rank AS INTEGER) AS rank, offender_name FROM m WHERE rank <= 5"
)


def _fold(c: str) -> str:
    return rf"trim(regexp_replace(strip_accents(lower({c})), '[^\p{{L}}\p{{N}}]+', ' ', 'g'))"


def _sorted_words(c: str) -> str:
    return f"array_to_string(list_sort(string_split({c}, ' ')), ' ')"


def _sim(a: str, b: str) -> str:
    return f"(1 - levenshtein({a}, {b}) / greatest(length({a}), length({b})))"


MATCH_NAMES_FUZZY_SQL = _with_prepared(
    f", t AS (SELECT term_id, {_fold('term')} AS t FROM search_terms),\n"
    f"n AS (SELECT DISTINCT offender_name, {_fold('offender_name')} AS n FROM prepared WHERE offender_name IS NOT NULL),\n"
    "s AS (SELECT term_id, offender_name, greatest(100.0 * "
    f"{_sim('t', 'n')}, 95.0 * {_sim(_sorted_words('t'), _sorted_words('n'))}, "
    "CASE WHEN strpos(n, t) > 0 THEN 90.0 ELSE 0.0 END) AS score FROM t, n WHERE t <> '' AND n <> ''),\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY score DESC, offender_name) AS rank FROM s "
    "WHERE score >= 90)\n"
    "SELECT term_id, CAST(rank AS INTEGER) AS rank, offender_name, score FROM r WHERE rank <= 5"
)


# ------------------------------------------------------------------ trends

OFFENDER_HISTORY_SQL = _with_curated(
    ", g AS (SELECT offender_name, offender_doc, year, count(*) AS notices, "
    "CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount FROM curated "
    "WHERE offender_name IS NOT NULL AND offender_doc IS NOT NULL AND year IS NOT NULL GROUP BY ALL),\n"
    "a AS (SELECT *, count(*) OVER (PARTITION BY offender_name, offender_doc) AS years_active FROM g)\n"
    f"SELECT offender_name, CASE WHEN {_personal(_strip('offender_doc'))} OR {_cpf_shape('offender_doc')} "
    "THEN offender_doc[1:3] || '.***.***-' || offender_doc[-2:] ELSE offender_doc END AS document, "
    "year, notices, total_amount, years_active FROM a WHERE years_active >= 2"
)

STATE_YEAR_MATRIX_SQL = _with_curated(
    ", g AS (SELECT state, year, count(*) AS notices, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount "
    "FROM curated WHERE state IS NOT NULL AND year IS NOT NULL GROUP BY ALL)\n"
    "SELECT state, year, notices, total_amount, 100.0 * notices / sum(notices) OVER (PARTITION BY year) AS year_share "
    "FROM g"
)

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS load_month,
    datediff('day', CAST({_issued(_strip('DAT_HORA_AUTO_INFRACAO'))} AS DATE), CAST(created_at AS DATE)) AS delay
  FROM infraction_notices
)
SELECT load_month, count(*) AS loaded, count(delay) AS dated, count(*) FILTER (WHERE delay > 365) AS late,
  avg(delay) AS mean_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days FROM r GROUP BY load_month"""

MUNICIPALITY_TREND_SQL = _with_curated(
    ", g AS (SELECT municipality_code, year, month, count(*) AS notices, "
    "CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount FROM curated "
    "WHERE municipality_code IS NOT NULL AND issued_at IS NOT NULL GROUP BY ALL)\n"
    "SELECT municipality_code, year, month, notices, total_amount, "
    "lag(notices) OVER (PARTITION BY municipality_code ORDER BY year, month) AS previous_notices, "
    "notices - lag(notices) OVER (PARTITION BY municipality_code ORDER BY year, month) AS change FROM g"
)

UPDATE_LATENCY_REPORT_SQL = """
WITH e AS (
  SELECT CAST(received_at AS DATE) AS received_on, change_id, count(*) AS copies,
    max(CASE WHEN received_at > changed_at + INTERVAL 1 DAY THEN 1 ELSE 0 END) AS is_late
  FROM notice_updates GROUP BY ALL
)
SELECT received_on, CAST(sum(copies) AS BIGINT) AS events, count(*) AS distinct_events,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated, CAST(sum(is_late) AS BIGINT) AS late_events
FROM e GROUP BY received_on"""

OFFENDER_RECIDIVISM_SQL = _with_curated(
    ", n AS (SELECT offender_name, offender_doc, CAST(issued_at AS DATE) AS day FROM curated "
    "WHERE offender_name IS NOT NULL AND offender_doc IS NOT NULL AND issued_at IS NOT NULL),\n"
    "g AS (SELECT *, day - lag(day) OVER (PARTITION BY offender_name, offender_doc ORDER BY day) AS gap FROM n),\n"
    "o AS (SELECT offender_name, offender_doc, count(*) AS notices, min(day) AS first_day, max(day) AS last_day, "
    "count(*) FILTER (WHERE gap <= 365) AS within FROM g GROUP BY offender_name, offender_doc HAVING count(*) >= 2)\n"
    f"SELECT offender_name, CASE WHEN {_personal(_strip('offender_doc'))} OR {_cpf_shape('offender_doc')} "
    "THEN offender_doc[1:3] || '.***.***-' || offender_doc[-2:] ELSE offender_doc END AS document, notices, "
    "first_day, last_day, (last_day - first_day) / (notices - 1) AS mean_gap_days, within / (notices - 1) AS repeat_share "
    "FROM o"
)

OFFENDER_PROFILE_SQL = _with_prepared(
    f", fm AS ({MATCH_NAMES_FUZZY_SQL}),\n"
    "j AS (SELECT fm.term_id, p.infraction_type, p.amount FROM (SELECT DISTINCT term_id, offender_name FROM fm) fm "
    "JOIN prepared p ON p.offender_name = fm.offender_name),\n"
    "t AS (SELECT term_id, infraction_type, count(*) AS notices, sum(amount) AS amt FROM j GROUP BY ALL),\n"
    "w AS (SELECT term_id, infraction_type, notices, sum(notices) OVER (PARTITION BY term_id) AS term_notices, "
    "CAST(coalesce(sum(amt) OVER (PARTITION BY term_id), 0) AS DECIMAL(28,2)) AS term_amount FROM t)\n"
    "SELECT * FROM w WHERE infraction_type IS NOT NULL"
)

# Every reference statement, by job name.
HEAT_MAP_GRID_SQL = _with_curated(
    "SELECT CAST(floor(lat * 4) / 4 AS DECIMAL(5,2)) AS cell_lat, CAST(floor(lon * 4) / 4 AS DECIMAL(5,2)) AS cell_lon, "
    "count(*) AS notices, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount "
    "FROM curated WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2"
)

ENFORCEMENT_CUBE_SQL = _with_curated(
    """,
g AS (
  SELECT year, grouping(state) = 0 AS by_state, state, grouping(infraction_type) = 0 AS by_type, infraction_type,
    count(*) AS notices, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM curated WHERE year IS NOT NULL
  GROUP BY GROUPING SETS ((year), (year, state), (year, infraction_type), (year, state, infraction_type))
)
SELECT g.*, CASE WHEN p.total_amount > 0 THEN
    CAST(100 AS DOUBLE) * CAST(g.total_amount - p.total_amount AS DOUBLE) / CAST(p.total_amount AS DOUBLE) END AS amount_growth
FROM g LEFT JOIN g p ON p.year = g.year - 1 AND p.by_state = g.by_state AND p.by_type = g.by_type
  AND p.state IS NOT DISTINCT FROM g.state AND p.infraction_type IS NOT DISTINCT FROM g.infraction_type"""
)

TYPE_MIX_BY_STATE_SQL = _with_curated(
    """,
g AS (
  SELECT state, infraction_type, count(*) AS notices,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS total_amount
  FROM curated WHERE state IS NOT NULL AND infraction_type IS NOT NULL GROUP BY ALL
),
s AS (SELECT state, sum(notices) AS n, CAST(sum(total_amount) AS DOUBLE) AS fines FROM g GROUP BY state)
SELECT state, infraction_type, notices, CAST(100 AS DOUBLE) * notices / n AS notice_share, total_amount,
  CASE WHEN fines > 0 THEN CAST(100 AS DOUBLE) * CAST(total_amount AS DOUBLE) / fines END AS fine_share
FROM g JOIN s USING (state)"""
)

NOTICE_VERSIONS_SQL = _with_curated(
    f""",
{_CHANGES},
one AS (
  SELECT * FROM ch WHERE notice_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY notice_no, changed_at ORDER BY change_id DESC) = 1
),
v AS (
  SELECT notice_no, 0 AS step, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS change_id, '' AS change_type,
    status, amount, severity, cancelled FROM curated
  UNION ALL
  SELECT notice_no, 1, CAST(changed_at AS TIMESTAMP), change_id, coalesce(change_type, ''), status, amount, severity, cancelled FROM one
),
t AS (SELECT *, lead(valid_from) OVER (PARTITION BY notice_no ORDER BY step, valid_from NULLS FIRST) AS valid_to FROM v)
SELECT notice_no, CAST(row_number() OVER (PARTITION BY notice_no ORDER BY step, valid_from NULLS FIRST) AS INTEGER) AS version,
  valid_from, valid_to, change_id, status, amount, severity, cancelled
FROM t WHERE change_type <> 'EXCLUSAO'"""
)

_VIEW_TYPES = (
    "notice_no string", "source_id bigint", "issued_at timestamp_ntz", "year int", "month int", "amount decimal(18,2)",
    "state string", "municipality_code bigint", "municipality string", "infraction_type string", "severity string",
    "status string", "offender_name string", "offender_doc string", "doc_type string", "lat double", "lon double",
)
DESCRIBE_NOTICE_VIEW_SQL = _with_curated("\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c.split()[0]}' AS column_name, '{c.split()[1]}' AS data_type, count({c.split()[0]}) AS filled FROM curated"
    for i, c in enumerate(_VIEW_TYPES, 1)
))

STATUS_TIMELINE_SQL = f"""
WITH v AS ({NOTICE_VERSIONS_SQL}), c AS ({CURATE_NOTICES_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, v.status, count(*) AS notices, CAST(coalesce(sum(v.amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM v LEFT JOIN c ON v.notice_no = c.notice_no
JOIN d ON (v.valid_from IS NULL OR CAST(v.valid_from AS DATE) <= d.day) AND (v.valid_to IS NULL OR CAST(v.valid_to AS DATE) > d.day)
  AND (c.issued_at IS NULL OR CAST(c.issued_at AS DATE) <= d.day)
GROUP BY ALL"""

REPAIR_STATES_SQL = _with_curated(
    f""",
r AS (
  SELECT notice_no, CASE WHEN upper(state) IN ({_STATES}) THEN upper(state) END AS own, municipality_code AS code,
    lower(regexp_replace(municipality, '\\s+', ' ', 'g')) AS name FROM curated
),
pc AS (SELECT code, own, count(*) AS n FROM r WHERE own IS NOT NULL AND code IS NOT NULL GROUP BY ALL),
c AS (SELECT code, own FROM pc QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, own) = 1),
n AS (SELECT name, min(own) AS own FROM r WHERE own IS NOT NULL AND name IS NOT NULL GROUP BY name HAVING count(DISTINCT own) = 1)
SELECT notice_no, coalesce(r.own, c.own, n.own) AS state,
  CASE WHEN r.own IS NOT NULL THEN 'given' WHEN c.own IS NOT NULL THEN 'code' WHEN n.own IS NOT NULL THEN 'name' ELSE 'none' END AS source
FROM r LEFT JOIN c ON r.code = c.code LEFT JOIN n ON r.name = n.name"""
)

_MENTIONS = "\nUNION ALL\n".join(
    f"SELECT notice_no, '{plural}' AS unit, regexp_extract(text, '(?i)(?:^|[^0-9.,])((?:[0-9]{{1,3}}(?:\\.[0-9]{{3}})+|[0-9]+)(?:,[0-9]{{1,2}})?)"
    f"\\s+(?:{plural}|{singular})(?:[^\\pL\\pN_]|$)', 1) AS number FROM said"
    for plural, singular in (
        ("hectares", "hectare"), ("metros cúbicos", "metro cúbico"), ("quilos", "quilo"), ("litros", "litro"), ("espécimes", "espécime"),
    )
)
DAMAGE_BY_STATE_SQL = _with_curated(
    f""",
said AS (SELECT notice_no, DES_AUTO_INFRACAO AS text FROM kept JOIN infraction_notices ON source_id = id),
m AS ({_MENTIONS})
SELECT c.year, c.state, m.unit, count(*) AS notices,
  CAST(sum(CAST(replace(replace(m.number, '.', ''), ',', '.') AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS quantity
FROM m JOIN curated c ON m.notice_no = c.notice_no WHERE m.number <> '' GROUP BY ALL"""
)

FREQUENT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, count(*) AS occurrences, 100.0 * count(*) / (SELECT count(*) FROM infraction_notices) AS share "
    f"FROM infraction_notices GROUP BY \"{c}\" HAVING 100 * count(*) >= (SELECT count(*) FROM infraction_notices)"
    for c in SOURCE_COLUMNS
)

REPEAT_AREAS_SQL = _with_curated(
    r""",
a AS (
  SELECT notice_no, issued_at, offender_doc, regexp_extract(DS_WKT, '(?is)^\s*polygon\s*\(\s*\((.*)\)\s*\)\s*$', 1) AS body
  FROM curated JOIN infraction_notices ON source_id = id WHERE issued_at IS NOT NULL AND DS_WKT ILIKE '%polygon%'
),
r AS (SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\)\s*,\s*\(')) AS ring FROM a),
q AS (SELECT * EXCLUDE (ring), list_transform(string_split(ring, ','), lambda p: string_split(trim(regexp_replace(p, '\s+', ' ', 'g')), ' ')) AS ps FROM r),
e AS (
  SELECT notice_no, issued_at, offender_doc, unnest(list_zip(ps[:-2], ps[2:])) AS s FROM q
),
s AS (
  SELECT notice_no, issued_at, offender_doc, CAST(s[1][1] AS DOUBLE) AS x, CAST(s[1][2] AS DOUBLE) AS y,
    CAST(s[2][1] AS DOUBLE) AS u, CAST(s[2][2] AS DOUBLE) AS v FROM e
),
b AS (SELECT notice_no, min(least(x, u)) AS x1, max(greatest(x, u)) AS x2, min(least(y, v)) AS y1, max(greatest(y, v)) AS y2 FROM s GROUP BY notice_no),
n AS (
  SELECT b.notice_no, p.notice_no AS other, p.lon, p.lat, p.issued_at AS later, p.offender_doc AS later_doc
  FROM b JOIN curated p ON p.lon BETWEEN x1 AND x2 AND p.lat BETWEEN y1 AND y2 WHERE p.issued_at IS NOT NULL
),
i AS (
  SELECT n.notice_no, n.other, any_value(n.later) AS later, any_value(n.later_doc) AS later_doc, any_value(s.offender_doc) AS doc
  FROM n JOIN s ON n.notice_no = s.notice_no AND n.later > s.issued_at
  GROUP BY n.notice_no, n.other
  HAVING count(*) FILTER (WHERE (y > lat) <> (v > lat) AND lon < (u - x) * (lat - y) / nullif(v - y, 0) + x) % 2 = 1
)
SELECT notice_no, count(*) AS later_notices, count(*) FILTER (WHERE doc = later_doc) AS same_offender, min(later) AS first_return
FROM i GROUP BY notice_no"""
)

# Exact counts; the job's own are estimates.
OFFENDER_REACH_EXACT_SQL = _with_curated(
    """,
i AS (SELECT *, date_trunc('month', issued_at) AS m FROM curated WHERE issued_at IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM i), (SELECT max(m) FROM i), INTERVAL 1 MONTH)) AS DATE) AS month),
w AS (SELECT d.month, i.* EXCLUDE (month) FROM i JOIN d ON i.m <= d.month AND i.m > d.month - INTERVAL 12 MONTH),
e AS (SELECT * FROM w WHERE state IS NOT NULL UNION ALL SELECT * REPLACE (NULL AS state) FROM w)
SELECT state, month, count(*) AS notices,
  count(DISTINCT CASE WHEN offender_name IS NOT NULL AND offender_doc IS NOT NULL THEN {'n': offender_name, 'd': offender_doc} END) AS offenders,
  count(DISTINCT municipality_code) AS municipalities
FROM e GROUP BY state, month"""
)

REFERENCE_SQL = {
    "repeat_areas": REPEAT_AREAS_SQL,
    "status_timeline": STATUS_TIMELINE_SQL,
    "repair_states": REPAIR_STATES_SQL,
    "damage_by_state": DAMAGE_BY_STATE_SQL,
    "frequent_values": FREQUENT_VALUES_SQL,
    "curate_notices": CURATE_NOTICES_SQL,
    "prepare_notices": PREPARE_NOTICES_SQL,
    "overview_metrics": OVERVIEW_METRICS_SQL,
    "state_counts": STATE_COUNTS_SQL,
    "municipality_hotspots": MUNICIPALITY_HOTSPOTS_SQL,
    "fines_by_type": FINES_BY_TYPE_SQL,
    "severity_distribution": SEVERITY_DISTRIBUTION_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "offender_kind_counts": OFFENDER_KIND_COUNTS_SQL,
    "filter_states": FILTER_STATES_SQL,
    "filter_years": FILTER_YEARS_SQL,
    "filter_year_range": FILTER_YEAR_RANGE_SQL,
    "filter_periods": FILTER_PERIODS_SQL,
    "require_present": REQUIRE_PRESENT_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "monthly_counts": MONTHLY_COUNTS_SQL,
    "top_individuals": TOP_INDIVIDUALS_SQL,
    "top_companies": TOP_COMPANIES_SQL,
    "coverage_totals": COVERAGE_TOTALS_SQL,
    "state_shares": STATE_SHARES_SQL,
    "municipality_hotspots_by_name": MUNICIPALITY_HOTSPOTS_BY_NAME_SQL,
    "fine_share_by_type": FINE_SHARE_BY_TYPE_SQL,
    "severity_distribution_chat": SEVERITY_DISTRIBUTION_CHAT_SQL,
    "top_offenders": TOP_OFFENDERS_SQL,
    "top_offenders_cpf": TOP_OFFENDERS_CPF_SQL,
    "top_offenders_cnpj": TOP_OFFENDERS_CNPJ_SQL,
    "segment_top_by_value": SEGMENT_TOP_BY_VALUE_SQL,
    "segment_top_by_count": SEGMENT_TOP_BY_COUNT_SQL,
    "filter_segment": FILTER_SEGMENT_SQL,
    "key_audit": KEY_AUDIT_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "quality_profile": QUALITY_PROFILE_SQL,
    "missing_value_audit": MISSING_VALUE_AUDIT_SQL,
    "value_frequencies": VALUE_FREQUENCIES_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "dashboard_overview_batch": DASHBOARD_OVERVIEW_BATCH_SQL,
    "dashboard_panels_batch": DASHBOARD_PANELS_BATCH_SQL,
    "merge_notice_updates": MERGE_NOTICE_UPDATES_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "publish_offender_report": PUBLISH_OFFENDER_REPORT_SQL,
    "match_names_substring": MATCH_NAMES_SUBSTRING_SQL,
    "match_names_fuzzy": MATCH_NAMES_FUZZY_SQL,
    "offender_history": OFFENDER_HISTORY_SQL,
    "state_year_matrix": STATE_YEAR_MATRIX_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "municipality_trend": MUNICIPALITY_TREND_SQL,
    "update_latency_report": UPDATE_LATENCY_REPORT_SQL,
    "offender_recidivism": OFFENDER_RECIDIVISM_SQL,
    "offender_profile": OFFENDER_PROFILE_SQL,
    # The stream's final table is, by definition, the batch upsert's.
    "stream_notice_updates": MERGE_NOTICE_UPDATES_SQL,
    "resolve_offenders": RESOLVE_OFFENDERS_SQL,
    "stream_live_metrics": STREAM_LIVE_METRICS_SQL,
    "notice_versions": NOTICE_VERSIONS_SQL,
    "heat_map_grid": HEAT_MAP_GRID_SQL,
    "enforcement_cube": ENFORCEMENT_CUBE_SQL,
    "type_mix_by_state": TYPE_MIX_BY_STATE_SQL,
    "describe_notice_view": DESCRIBE_NOTICE_VIEW_SQL,
}
