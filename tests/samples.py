"""Source tables for the tests. All rows, names and personal identifiers are synthetic."""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from munipanel.sources.schemas import PAYMENT_TYPES

PAYMENT_COLUMNS = list(PAYMENT_TYPES)[:8]

# A worked example, small enough to verify by hand. All values are stored as strings.
EXAMPLE_SOURCES = {
    "bolsa_familia_antigo": [
        PAYMENT_COLUMNS,
        ("3550308", 2021, 12, 2021, 12, "c1", "n1", 100),
        (
            "3550308",
            None,
            None,
            2021,
            12,
            " c1 ",
            "n1",
            50,
        ),  # uses fallback period; ID is trimmed
        ("3550308", 2021, 11, 2021, 12, "c1", "n1", 70),  # not December
        (
            "3550308",
            2020,
            12,
            2020,
            12,
            "c1",
            "n1",
            10,
        ),  # no proficiency scores for this year
        (
            "3550308",
            "n/a",
            12,
            2021,
            12,
            "c8",
            None,
            999,
        ),  # no fallback for a malformed year
    ],
    "novo_bolsa_familia": [
        PAYMENT_COLUMNS,
        (
            "3550308",
            2021,
            12,
            2022,
            1,
            "",
            "n1",
            200,
        ),  # late payment under a second beneficiary ID
        ("3550308", 2021, 12, 2021, 12, " ", None, 999),  # missing beneficiary ID
        ("3550308", 2021, 13, 2021, 12, "c9", None, 999),  # invalid month
        (
            "3304557",
            2021,
            12,
            2021,
            12,
            "c2",
            None,
            "n/a",
        ),  # counted, with a null amount
    ],
    "bpc": [
        PAYMENT_COLUMNS,
        ("3550308", 2021, 12, 2021, 12, "c1", None, 1000),  # also in another programme
        (
            "1100015",
            2021,
            12,
            2021,
            12,
            "c3",
            None,
            300,
        ),  # municipality with no CAGED records
        (None, 2021, 12, 2021, 12, "c4", None, 999),
        ("3550308", 2022, 6, 2022, 6, "c1", None, 400),
        ("3550308", 2022, 12, 2022, 12, "c1", None, 500),
    ],
    "caged": [
        ("id_municipio", "ano", "mes", "saldo_movimentacao", "salario_mensal"),
        ("3550308", 2020, 12, 1, 1000),
        ("3550308", 2021, 11, 1, 1500),
        ("3550308", 2021, 12, 1, 2000),
        ("3550308", 2021, 12, 1, 4000),
        ("3550308", 2021, 12, -1, None),
        ("3304557", 2021, 12, -1, 1200),
        ("3550308", 2022, 6, 1, 2500),
        ("3550308", 2022, 12, -1, 3500),
    ],
    "pib": [
        ("id_municipio", "ano", "pib"),
        ("3550308", 2020, 40000),
        ("3550308", 2021, 50000),
        ("3550308", 2022, 80000),
        ("3304557", 2021, 30000),
        ("1100015", 2021, 5000),
    ],
    "gini": [("id_uf", "ano", "gini_pib"), ("035", 2021, 0.8), ("35", 2022, 0.7)],
    "populacao": [
        ("id_municipio", "ano", "populacao"),
        ("3550308", 2020, 1000),
        ("3550308", 2021, 1000),  # the smaller value determines GDP per capita
        ("3550308", 2021, 2000),  # the larger value is reported as the population
        ("3550308", 2022, 4000),
        ("3304557", 2021, 0),
        ("1100015", 2021, 500),
    ],
    "proficiencia": [
        ("id_municipio", "sigla_uf", "ano", "proficiencia"),
        ("3550308", "SP", 2021, 200),
        ("3550308", "SP", 2021, 300),
        ("3550308", "SP", 2022, 260),
        ("3304557", "RJ", 2021, 220),
        ("1100015", "RO", 2021, 180),
    ],
    "uf_taxa_alfabetizacao": [
        ("sigla_uf", "ano", "taxa_alfabetizacao"),
        ("SP", 2021, 60),
        ("RJ", 2021, 50),
    ],
}

EXAMPLE_FEATURES = [
    (
        "3304557",
        2021,
        12,
        date(2021, 12, 1),
        1,
        None,
        -1,
        1200,
        None,
        None,
        0,
        None,
        220,
        50,
    ),
    (
        "3550308",
        2021,
        12,
        date(2021, 12, 1),
        2,
        1350,
        1,
        3000,
        50,
        0.8,
        2000,
        1,
        250,
        60,
    ),
    (
        "3550308",
        2022,
        12,
        date(2022, 12, 1),
        1,
        500,
        -1,
        3500,
        20,
        0.7,
        4000,
        0.25,
        260,
        None,
    ),
]

# Free-text values that exercise CSV edge cases.
EDGE_CASE_TEXTS = [
    "JOÃO",
    "a,b",
    'say "oi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    "  padded  ",
    "\t",
    "\xa0",
    "#hash",
    "\\N",
    "null",
    "007",
    "x" * 10_000,
]


def make_example_tables() -> dict[str, pa.Table]:
    """Build the nine source tables for the worked example."""
    return {
        name: pa.table(
            {
                column: pa.array(
                    [None if v is None else str(v) for v in values], pa.string()
                )
                for column, *values in zip(*rows, strict=True)
            }
        )
        for name, rows in EXAMPLE_SOURCES.items()
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all eleven source tables with low-cardinality keys and edge-case values."""
    rng = random.Random(seed)

    def sampler(common_values, edge_cases=(), edge_case_rate=0.12):
        return lambda: rng.choice(
            [*edge_cases, None] if rng.random() < edge_case_rate else common_values
        )

    def string_sampler(sample_number):
        def sample_string():
            value = sample_number()
            template = sampler(["{}"], [" {} ", "n/a", "-", "1,5", "", " "])()
            can_format = (
                value is not None and template is not None and math.isfinite(value)
            )
            return template.format(value) if can_format else None

        return sample_string

    def make_table(num_rows, **samplers):
        rows = [
            {name: sample() for name, sample in samplers.items()}
            for _ in range(num_rows)
        ]
        return pa.Table.from_pylist(
            rows + rows[: num_rows // 10] + [dict.fromkeys(samplers)]
        )

    def float_sampler(low, high):
        values = [rng.randrange(low * 4, high * 4) / 4 for _ in range(60)]
        return sampler(
            values, [0.0, -8.0, None, None, math.nan, math.inf, -math.inf, high * 100.0]
        )

    municipality_ids = ["0400001"] * 4 + [
        "0400002",
        "0400003",
        "6100001",
        "6100002",
        "9200001",
        "",
    ]
    municipality = sampler(municipality_ids, [" ", "6", "0400001 ", "é😀1", "！"])
    year = sampler(
        [2021, 2022, 2023, 2024], [2025, 2025, 2020, 1900, 1, 9999, 0, -3, 10000, 2**62]
    )
    month = sampler([*range(1, 13), 10, 11, 12, 12, 12, 1], [0, 13, -1, 2**40])
    state = sampler(["AA", "BB", "CC"], ["aa", "", "\xa0", " AA"])
    malformed_ids = [
        "",
        " ",
        "\t",
        "\xa0",
        " 101\r\n",
        "102\u2003",
        "000",
        "9",
        "a:b",
        "1 1",
        "é1é",
    ]
    payment_samplers = {
        "id_municipio": municipality,
        "ano_referencia": year,
        "mes_referencia": month,
        "ano_competencia": year,
        "mes_competencia": month,
        "cpf_favorecido": sampler(
            [str(n) for n in range(100, 112)], malformed_ids, 0.3
        ),
        "nis_favorecido": sampler(
            [None], [*malformed_ids, *map(str, range(105, 400))], 0.02
        ),
        "valor_parcela": float_sampler(50, 900),
        "sigla_uf": state,
        "nome_favorecido": sampler(EDGE_CASE_TEXTS, [""]),
    }
    numeric_columns = [
        name for name, dtype in PAYMENT_TYPES.items() if dtype != "string"
    ]
    caged_samplers = {
        "id_municipio": municipality,
        "ano": year,
        "mes": month,
        "saldo_movimentacao": sampler([1, -1], [0, 2]),
        "salario_mensal": float_sampler(900, 4000),
        "sigla_uf": state,
        "cnae_2_secao": sampler(["A", "B"], ["a", "", " ", " A\t"]),
        "cbo_2002": sampler(["111111", "222222", "333333"], ["", "\xa0"]),
        "grau_instrucao": sampler(range(1, 12), [99]),
        "idade": sampler(range(18, 70), [0, 999, 2**62]),
        "horas_contratuais": sampler([20, 30, 44], [0, -1]),
    }
    adjustment_samplers = caged_samplers | {
        "ano_declaracao": year,
        "mes_declaracao": month,
    }
    return {
        "bolsa_familia_antigo": make_table(
            900,
            **payment_samplers
            | {n: string_sampler(payment_samplers[n]) for n in numeric_columns},
        ),
        "novo_bolsa_familia": make_table(900, **payment_samplers),
        "bpc": make_table(400, **payment_samplers),
        "caged": make_table(900, **caged_samplers),
        "caged_fora_prazo": make_table(80, **adjustment_samplers),
        "caged_excluida": make_table(60, **adjustment_samplers),
        "proficiencia": make_table(
            300,
            id_municipio=municipality,
            sigla_uf=state,
            ano=year,
            proficiencia=float_sampler(100, 400),
            id_escola=sampler(range(4)),
            id_aluno=sampler(range(9)),
            serie=sampler([5, 9]),
            disciplina=sampler(["LP", "MT"], ["lp", ""]),
            peso_aluno=float_sampler(1, 3),
        ),
        "populacao": make_table(
            110, id_municipio=municipality, ano=year, populacao=float_sampler(500, 9000)
        ),
        "pib": make_table(
            130,
            id_municipio=municipality,
            ano=string_sampler(year),
            pib=string_sampler(float_sampler(-900, 9000)),
        ),
        "gini": make_table(
            25,
            id_uf=sampler(["4", "004", " 61", "610", "92"], ["n/a", "-4", ""]),
            ano=string_sampler(year),
            gini_pib=string_sampler(sampler([0.25, 0.5, 0.625, 0.75])),
        ),
        "uf_taxa_alfabetizacao": make_table(
            25,
            sigla_uf=state,
            ano=year,
            taxa_alfabetizacao=float_sampler(40, 90),
            rede=sampler(["total"]),
        ),
    }


def write(tables: dict[str, pa.Table], output_dir: Path) -> str:
    """Write each table to a Parquet file in the output directory and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
