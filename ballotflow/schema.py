"""Column roles, table layouts and published names."""

from __future__ import annotations

# Raw ballot-box rows, every field text as read from the result CSV files.
BALLOT_COLUMNS = [
    "source_file", "DT_GERACAO", "HH_GERACAO", "ANO_ELEICAO", "NR_TURNO", "SG_UF",
    "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_ZONA", "NR_SECAO", "NR_LOCAL_VOTACAO",
    "CD_CARGO_PERGUNTA", "DS_CARGO_PERGUNTA", "NR_PARTIDO", "SG_PARTIDO",
    "DT_BU_RECEBIDO", "QT_APTOS", "QT_COMPARECIMENTO", "QT_ABSTENCOES",
    "CD_TIPO_VOTAVEL", "DS_TIPO_VOTAVEL", "NR_VOTAVEL", "NM_VOTAVEL", "QT_VOTOS",
    "NR_URNA_EFETIVADA", "DT_ABERTURA", "DT_ENCERRAMENTO",
    "QT_ELEITORES_BIOMETRIA_NH", "DS_AGREGADAS",
]

# Columns a result CSV must carry for ingestion, in the order the parser
# returns them (source_file is added from the member name).
RAW_REQUIRED = [
    "ANO_ELEICAO", "NR_TURNO", "SG_UF", "NM_MUNICIPIO", "NR_ZONA", "NR_SECAO",
    "NR_PARTIDO", "SG_PARTIDO", "QT_APTOS", "QT_COMPARECIMENTO", "QT_ABSTENCOES",
    "NM_VOTAVEL", "QT_VOTOS", "QT_ELEITORES_BIOMETRIA_NH", "CD_CARGO_PERGUNTA",
]

# The typed fact table: the first 14 required columns, in this order.
FACT_COLUMNS = RAW_REQUIRED[:14]

# Counts stored as integers in the fact table.
FACT_COUNT_COLUMNS = [
    "QT_APTOS", "QT_COMPARECIMENTO", "QT_ABSTENCOES", "QT_VOTOS",
    "QT_ELEITORES_BIOMETRIA_NH",
]

ROUND = "NR_TURNO"
OFFICE = "CD_CARGO_PERGUNTA"
OFFICE_LABEL = "DS_CARGO_PERGUNTA"
STATE = "SG_UF"
MUNICIPALITY = "CD_MUNICIPIO"
ZONE = "NR_ZONA"
SECTION = "NR_SECAO"
CHOICE = "NM_VOTAVEL"
PARTY = "SG_PARTIDO"
VOTES = "QT_VOTOS"
ELIGIBLE = "QT_APTOS"
PRESENT = "QT_COMPARECIMENTO"
ABSENT = "QT_ABSTENCOES"
SOURCE_FILE = "source_file"
RECEIVED = "DT_BU_RECEBIDO"
OPENED = "DT_ABERTURA"
CLOSED = "DT_ENCERRAMENTO"
MERGED = "DS_AGREGADAS"

# A polling station is identified by these four text columns.
STATION = [STATE, MUNICIPALITY, ZONE, SECTION]

# Office codes used by the result files.
PRESIDENT = 1
GOVERNOR = 3

# Names of blank and spoiled ballots as they appear in NM_VOTAVEL.
BLANK = "Branco"
SPOILED = "Nulo"

# Layout of the bulletin timestamps, day/month/year hour:minute:second, with
# every digit written as 'd'.
TIME_SHAPE = "00/00/0000 00:00:00"

# Published dataset folders, in publishing order, and the report column
# names each one uses on disk.
PUBLISHED_TABLES = [
    "fact", "candidatos_2t", "votosUFCandidato1t", "votosUFCandidato2t",
    "votospercVotosCandidatoUF1t", "percVotosCandidatoUF2t",
    "difVotosUFCandidato", "difPercVotosCandidatoUF", "tabela_final",
]

# Snake-case report columns -> names used in the published tables.
PUBLISHED_NAMES = {
    "votes_1": "VotosUFCandidato-1T",
    "votes_2": "VotosUFCandidato-2T",
    "share_1": "% Votos UF 1T",
    "share_2": "% Votos UF 2T",
    "vote_change": "Dif. VotosUFCandidato",
    "share_change": "Dif. % Votos UF",
}
