"""Names shared by the jobs: source columns, table names and fixed code lists."""

from __future__ import annotations

# Tables of a notice data folder, stored as ``<folder>/<name>.parquet``.
NOTICES = "infraction_notices"
UPDATES = "notice_updates"
ARCHIVES = "archive_members"
SEARCH_TERMS = "search_terms"
TARGET_COLUMNS = "target_columns"
DASHBOARD_REQUESTS = "dashboard_requests"

# Business key of a notice.
KEY = "NUM_AUTO_INFRACAO"

# The 34 source columns of the stored notice table, in stored order.
SOURCE_COLUMNS = (
    "SEQ_AUTO_INFRACAO", "NUM_AUTO_INFRACAO", "SER_AUTO_INFRACAO", "TIPO_AUTO",
    "TIPO_MULTA", "VAL_AUTO_INFRACAO", "GRAVIDADE_INFRACAO", "MOTIVACAO_CONDUTA",
    "EFEITO_MEIO_AMBIENTE", "UNID_ARRECADACAO", "DES_AUTO_INFRACAO",
    "DAT_HORA_AUTO_INFRACAO", "DT_FATO_INFRACIONAL", "DAT_CIENCIA_AUTUACAO",
    "COD_MUNICIPIO", "MUNICIPIO", "UF", "NUM_PROCESSO", "COD_INFRACAO",
    "DES_INFRACAO", "TIPO_INFRACAO", "CD_RECEITA_AUTO_INFRACAO",
    "TP_PESSOA_INFRATOR", "NUM_PESSOA_INFRATOR", "NOME_INFRATOR",
    "CPF_CNPJ_INFRATOR", "NUM_LONGITUDE_AUTO", "NUM_LATITUDE_AUTO", "DS_WKT",
    "DS_BIOMAS_ATINGIDOS", "DES_STATUS_FORMULARIO", "SIT_CANCELADO",
    "DT_ULT_ALTERACAO", "ULTIMA_ATUALIZACAO_RELATORIO",
)

# Database-managed columns of the stored table, never taken from a load.
MANAGED_COLUMNS = ("id", "created_at", "updated_at")

# Columns a load cannot do without.
REQUIRED_LOAD_COLUMNS = ("NUM_AUTO_INFRACAO", "UF", "TIPO_INFRACAO")

# Code and sequence columns that a snapshot refresh stores as integers, when
# a load carries them (NUM_PROCESSO has 17 digits, so it is kept as
# decimal(38,0) rather than bigint).
INTEGER_CODE_COLUMNS = (
    "CD_RECEITA_AUTO_INFRACAO", "SEQ_AUTO_INFRACAO", "COD_MUNICIPIO", "COD_INFRACAO",
    "NUM_PESSOA_INFRATOR", "SEQ_NOTIFICACAO", "SEQ_ACAO_FISCALIZATORIA", "SEQ_ORDEM_FISCALIZACAO",
    "SEQ_SOLICITACAO_RECURSO", "SOLICITACAO_RECURSO",
)
WIDE_INTEGER_CODE_COLUMNS = ("NUM_PROCESSO",)

# The 27 Brazilian state codes (26 states and the Federal District).
STATE_CODES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG",
    "PA", "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE",
    "TO",
)

# Columns of an archive extract: the union of the headers the archives use,
# in the order the raw notice table lists them.
EXTRACT_COLUMNS = (
    "SEQ_AUTO_INFRACAO", "NUM_AUTO_INFRACAO", "TIPO_AUTO", "VAL_AUTO_INFRACAO",
    "GRAVIDADE_INFRACAO", "DES_AUTO_INFRACAO", "DAT_HORA_AUTO_INFRACAO",
    "COD_MUNICIPIO", "MUNICIPIO", "UF", "NUM_PROCESSO", "COD_INFRACAO",
    "TIPO_INFRACAO", "TP_PESSOA_INFRATOR", "NOME_INFRATOR", "CPF_CNPJ_INFRATOR",
    "NUM_LONGITUDE_AUTO", "NUM_LATITUDE_AUTO", "DS_WKT", "DES_STATUS_FORMULARIO",
    "SIT_CANCELADO", "CD_TERMOS_EMBARGOS", "TP_ORIGEM_REGISTRO_AUTO",
)
# Older yearly extracts carry one more column.
LEGACY_EXTRA_COLUMNS = ("OBS_LEGADO",)
