"""Logical source names and the schemas of their landing files."""

OLD_BOLSA_FAMILIA = "bolsa_familia_antigo"
NEW_BOLSA_FAMILIA = "novo_bolsa_familia"
BPC = "bpc"
PROGRAMMES = (OLD_BOLSA_FAMILIA, NEW_BOLSA_FAMILIA, BPC)

CAGED_ON_TIME = "caged"
CAGED_LATE = "caged_fora_prazo"
CAGED_CANCELLED = "caged_excluida"
EMPLOYMENT_SOURCES = (CAGED_ON_TIME, CAGED_LATE, CAGED_CANCELLED)

ANNUAL_SOURCES = ("populacao", "pib", "gini", "proficiencia", "uf_taxa_alfabetizacao")
FEATURE_SOURCES = (*PROGRAMMES, CAGED_ON_TIME, *ANNUAL_SOURCES)

PAYMENT_TYPES = {
    "id_municipio": "string",
    "ano_referencia": "long",
    "mes_referencia": "long",
    "ano_competencia": "long",
    "mes_competencia": "long",
    "cpf_favorecido": "string",
    "nis_favorecido": "string",
    "valor_parcela": "double",
    "sigla_uf": "string",
    "nome_favorecido": "string",
}
PAYMENT_NUMERIC_TYPES = {
    name: dtype for name, dtype in PAYMENT_TYPES.items() if dtype != "string"
}

MOVEMENT_TYPES = {
    "id_municipio": "string",
    "ano": "long",
    "mes": "long",
    "saldo_movimentacao": "long",
    "salario_mensal": "double",
    "sigla_uf": "string",
    "cnae_2_secao": "string",
    "cbo_2002": "string",
    "grau_instrucao": "long",
    "idade": "long",
    "horas_contratuais": "long",
}
DECLARATION_TYPES = {"ano_declaracao": "long", "mes_declaracao": "long"}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


PAYMENT_STRING_SCHEMA = to_ddl(dict.fromkeys(PAYMENT_TYPES, "string"))

LANDING_SCHEMAS = {
    OLD_BOLSA_FAMILIA: PAYMENT_STRING_SCHEMA,
    NEW_BOLSA_FAMILIA: to_ddl(PAYMENT_TYPES),
    BPC: to_ddl(PAYMENT_TYPES),
    CAGED_ON_TIME: to_ddl(MOVEMENT_TYPES),
    CAGED_LATE: to_ddl(MOVEMENT_TYPES | DECLARATION_TYPES),
    CAGED_CANCELLED: to_ddl(MOVEMENT_TYPES | DECLARATION_TYPES),
}
