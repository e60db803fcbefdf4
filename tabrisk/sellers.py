"""Columns, synonyms and vulnerability rules for the street seller questionnaire."""

import unicodedata

from tabrisk.rules import (
    CategoryRule,
    FeatureSet,
    FileLayout,
    IndicatorRule,
    Rules,
    ThresholdRule,
)

SELF_REPORTED_FLAGS = (
    "discapacidad",
    "victima_conflicto",
    "resguardo_indigena",
    "lgbtiq",
    "pertenece_asociacion",
)

ANSWER_COLUMNS = (
    "mes_de_radicacion",
    "genero",
    "edad",
    "adulto_mayor",
    "nacionalidad",
    "producto_que_vende",
    "detalle_del_producto",
    *SELF_REPORTED_FLAGS,
)

FEATURES = FeatureSet(
    names=(
        "genero",
        "edad",
        "adulto_mayor",
        "nacionalidad",
        "producto_que_vende",
        *SELF_REPORTED_FLAGS,
        "migrante_venezolano",
    ),
    categories=("genero", "nacionalidad", "producto_que_vende"),
    number="edad",
)

# Synonym mappings, and frequency thresholds for grouping rare values into an "other" category.
GENDER = CategoryRule(
    "genero",
    synonyms={
        "F": "FEMENINO",
        "FEMENIN": "FEMENINO",
        "MUJER": "FEMENINO",
        "M": "MASCULINO",
        "MASCULIN": "MASCULINO",
        "HOMBRE": "MASCULINO",
    },
    allowed=("FEMENINO", "MASCULINO"),
)
NATIONALITY = CategoryRule(
    "nacionalidad",
    synonyms={"COLOMBIANO": "COLOMBIANA", "VENEZOLANO": "VENEZOLANA"},
    min_count=3,
    other="OTRA",
)
PRODUCT = CategoryRule(
    "producto_que_vende",
    synonyms={"PRENDAS DE VESTIR": "ROPA", "PRENDAS_DE_VESTIR": "ROPA"},
    keep_top=5,
    other="OTROS",
)

RULES = Rules(
    categories=(GENDER, NATIONALITY, PRODUCT),
    numbers=("edad",),
    flags=SELF_REPORTED_FLAGS,
    threshold=ThresholdRule("adulto_mayor", "edad", above=60),
    indicator=IndicatorRule("migrante_venezolano", "nacionalidad", "VENEZOLANA"),
    score_parts=(
        "adulto_mayor",
        "discapacidad",
        "victima_conflicto",
        "resguardo_indigena",
    ),
)

# Columns that determine whether a record passes filtering and which level it is assigned.
LEVEL_INPUT_COLUMNS = (
    "genero",
    "edad",
    "discapacidad",
    "victima_conflicto",
    "resguardo_indigena",
)

# Month names used in the filing month column, in calendar order.
MONTHS = (
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
)

# Maps questionnaire headers to column names. ``FILE_LAYOUT`` also accepts each header without accents.
_HEADER_TO_COLUMN = {
    "Nº": "n",
    "N": "n",
    "MES_DE_RADICACIÓN": "mes_de_radicacion",
    "GÉNERO": "genero",
    "EDAD": "edad",
    "ADULTO_MAYOR": "adulto_mayor",
    "NACIONALIDAD": "nacionalidad",
    "PRODUCTO_QUE_VENDE": "producto_que_vende",
    "DETALLE_DEL_PRODUCTO": "detalle_del_producto",
    "PERSONA_EN_DISCAPACIDAD": "discapacidad",
    "CERTIFICADO_REGISTRO_ÚNICO_DE_VÍCTIMAS_CONFLICTO_ARMADO": "victima_conflicto",
    "CERTIFICADO_RESGUARDO_INDÍGENA": "resguardo_indigena",
    "IDENTIFICADO_LGBTIQ+": "lgbtiq",
    "PERTENECE_A_ALGUNA_ASOCIACIÓN": "pertenece_asociacion",
}


def _strip_accents(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    )


FILE_LAYOUT = FileLayout(
    key="n",
    texts=ANSWER_COLUMNS,
    headers={
        **_HEADER_TO_COLUMN,
        **{_strip_accents(name): column for name, column in _HEADER_TO_COLUMN.items()},
    },
)
