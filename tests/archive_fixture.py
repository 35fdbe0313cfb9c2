"""A small made-up archive table with the awkward cases the loader meets.

All names, ids and amounts here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

LANDED = dt.datetime(2025, 1, 2, 3, 4, 5)

M1 = (
    "NUM_AUTO_INFRACAO;UF;TIPO_INFRACAO;VAL_AUTO_INFRACAO;NOME_INFRATOR;DES_AUTO_INFRACAO;EXTRA_COL\r\n"
    '1;PA;Flora;10,50;JOSÉ;"texto; com ""aspas""\r\nduas linhas";x\r\n'
    "2;AM;Fauna;N/A;;curto\r\n"
    "3;PA;Flora;1;A;B;C;D\r\n"
    "4; MT ;Pesca;2,00;MARIA;desc;y\r\n"
).encode("utf-8")
M2 = "NUM_AUTO_INFRACAO;UF;TIPO_INFRACAO;VAL_AUTO_INFRACAO;NOME_INFRATOR;X\n9;PA;Flora;1;B;z\n".encode("utf-8")
M4 = (
    "NUM_AUTO_INFRACAO,UF,TIPO_INFRACAO,MUNICIPIO,VAL_AUTO_INFRACAO,SEQ_AUTO_INFRACAO\n"
    '5,SP,Flora,SÃO PAULO,"1.234,56",77\n'
).encode("iso-8859-1")
BAD = b"a|b|c\n1|2|3\n"


def part(i: int) -> bytes:
    return (
        "NUM_AUTO_INFRACAO\tUF\tTIPO_INFRACAO\tVAL_AUTO_INFRACAO\tNOME_INFRATOR\tCOD_MUNICIPIO\n"
        f"{100 + i}\tGO\tOutras\t{i},00\tFIRMA {i}\t 123\n"
    ).encode("utf-8")


MEMBERS = [
    (1, "a.zip", "dados_2024.csv", 0, M1),
    (2, "a.zip", "dados_2023.csv", 1, M2),
    (3, "a.zip", "LEIA-ME.txt", 2, b"leia\n"),
    (4, "a.zip", "dados_2025.CSV", 3, M4),
    (5, "a.zip", "dados_2024_vazio.csv", 4, b""),
    (6, "a.zip", "ruim_2024.csv", 5, BAD),
] + [(10 + i, "b.zip", f"p{i}.csv", i - 1, part(i)) for i in range(1, 8)] + [
    (20, "c.zip", "LEIA-ME.txt", 0, b"sem planilhas\n"),
    (21, "c.zip", "manual.pdf", 1, bytes(range(256))),
]

TARGETS = [
    "id", "created_at", "updated_at", "SEQ_AUTO_INFRACAO", "NUM_AUTO_INFRACAO", "VAL_AUTO_INFRACAO",
    "COD_MUNICIPIO", "MUNICIPIO", "UF", "TIPO_INFRACAO", "NOME_INFRATOR",
]


def write_archive_folder(spark, folder: str, members=MEMBERS, targets=TARGETS) -> str:
    rows = [(m, a, n, i, LANDED, c) for (m, a, n, i, c) in members]
    spark.createDataFrame(
        rows,
        "member_id bigint, archive_name string, member_name string, member_index int, landed_at timestamp_ntz, content binary",
    ).coalesce(1).write.parquet(os.path.join(folder, "archive_members.parquet"))
    spark.createDataFrame(
        [(c, i + 1, "text") for i, c in enumerate(targets)], "column_name string, ordinal int, data_type string"
    ).coalesce(1).write.parquet(os.path.join(folder, "target_columns.parquet"))
    return folder
