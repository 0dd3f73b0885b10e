"""Small hand-built ballot rows for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ballotflow.schema import BALLOT_COLUMNS

BALLOT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BALLOT_COLUMNS])

# Invented values filling the columns a test does not set.
DEFAULTS = {
    "source_file": "bweb_1t_AC_1.csv",
    "DT_GERACAO": "14/10/2030",
    "HH_GERACAO": "09:12:03",
    "ANO_ELEICAO": "2030",
    "CD_MUNICIPIO": "00001",
    "NM_MUNICIPIO": "SÃO 0",
    "NR_ZONA": "1",
    "NR_SECAO": "7",
    "NR_LOCAL_VOTACAO": "1000",
    "DS_CARGO_PERGUNTA": "Presidente",
    "NR_PARTIDO": "65",
    "SG_PARTIDO": "PA",
    "DT_BU_RECEBIDO": "06/10/2030 17:32:48",
    "QT_APTOS": "300",
    "QT_COMPARECIMENTO": "240",
    "QT_ABSTENCOES": "60",
    "CD_TIPO_VOTAVEL": "1",
    "DS_TIPO_VOTAVEL": "Nominal",
    "NR_VOTAVEL": "65",
    "NR_URNA_EFETIVADA": "10000005",
    "DT_ABERTURA": "06/10/2030 07:00:00",
    "DT_ENCERRAMENTO": "06/10/2030 17:00:00",
    "QT_ELEITORES_BIOMETRIA_NH": "2",
    "DS_AGREGADAS": None,
}


def ballots(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Ballot rows from dicts; missing columns take DEFAULTS, None is null."""
    full = []
    for r in rows:
        full.append(tuple(r[c] if c in r else DEFAULTS.get(c) for c in BALLOT_COLUMNS))
    return spark.createDataFrame(full, BALLOT_SCHEMA)


# The edge cases of the round comparison: five result columns per row
# (round; office; state; choice; votes), an empty field being null.
EDGE_ROWS = """\
1;1;AC;JOÃO;30
1;1;AC;JOÃO;20
1;1;AC;MARIA;30
1;1;AC;CARLA;100
1;1;AC;Branco;10
1;1;AC;Nulo;10
2;1;AC;JOÃO;90
2;1;AC;MARIA;100
2;1;AC;Branco;4
2;1;AC;Nulo;6
1;3;AC;Nulo;100
2;3;AC;CARLA;400
1;1;RR;JOÃO;1
1;1;RR;MARIA;1
1;1;RR;Branco;1
2;1;RR;JOÃO;2
2;1;RR;MARIA;1
1;1;AP;JOÃO;0
1;1;AP;MARIA;0
1;1;AP;;7
2;1;AP;JOÃO;5
2;1;AP;MARIA;abc
2;1;AP;;5
1;1;TO;JOÃO;23
1;1;TO;MARIA;137
2;1;TO;JOÃO;1
2;1;TO;MARIA;1
2;1;TO;Nulo;2
1;1;;JOÃO;9
2;1;;JOÃO;9
"""


def edge_rows() -> list[dict]:
    out = []
    for line in EDGE_ROWS.splitlines():
        rnd, office, state, choice, votes = [v if v != "" else None for v in line.split(";")]
        out.append(
            {"NR_TURNO": rnd, "CD_CARGO_PERGUNTA": office, "SG_UF": state, "NM_VOTAVEL": choice, "QT_VOTOS": votes}
        )
    return out
