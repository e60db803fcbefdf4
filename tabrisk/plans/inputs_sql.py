"""DuckDB SQL for the cell rules and for the views that several jobs start from.

It spells the rules out afresh rather than import them, so that it is an independent check of the jobs.
"""

CATEGORIES = ("genero", "nacionalidad", "producto_que_vende")
SELF_REPORTED_FLAGS = (
    "discapacidad",
    "victima_conflicto",
    "resguardo_indigena",
    "lgbtiq",
    "pertenece_asociacion",
)
FLAGS = ("adulto_mayor", *SELF_REPORTED_FLAGS, "migrante_venezolano")
ANSWER_COLUMNS = (
    *("mes_de_radicacion", "genero", "edad", "adulto_mayor", "nacionalidad"),
    *("producto_que_vende", "detalle_del_producto", *SELF_REPORTED_FLAGS),
)

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_SYNONYMS = {
    "genero": {
        "FEMENINO": "'F', 'FEMENIN', 'MUJER'",
        "MASCULINO": "'M', 'MASCULIN', 'HOMBRE'",
    },
    "nacionalidad": {"COLOMBIANA": "'COLOMBIANO'", "VENEZOLANA": "'VENEZOLANO'"},
    "producto_que_vende": {"ROPA": "'PRENDAS DE VESTIR', 'PRENDAS_DE_VESTIR'"},
}


def each(rule, columns) -> str:
    return ", ".join(f"{rule(column)} AS {column}" for column in columns)


def trim_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(cell: str) -> str:
    return f"upper({trim_whitespace(cell)})"


def missing(cell: str) -> str:
    return f"""(coalesce({cell}, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
        '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))"""


def present(cell: str) -> str:
    return f"CASE WHEN NOT {missing(cell)} THEN {cell} END"


def displayed(cell: str) -> str:
    return f"coalesce({trim_whitespace(present(cell))}, '')"


def number(cell: str) -> str:
    value = f"try_cast({trim_whitespace(cell)} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trim_whitespace(cell)}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_integer(cell: str) -> str:
    return f"CASE WHEN regexp_full_match({trim_whitespace(cell)}, '[+-]?[0-9]+') THEN try_cast({trim_whitespace(cell)} AS BIGINT) END"


def parse_flag(cell: str) -> str:
    return f"""CASE WHEN {normalize_text(cell)} IN ('SI', 'SÍ', 'VERDADERO', 'TRUE', '1') THEN 1
                    WHEN {normalize_text(cell)} IN ('NO', 'FALSO', 'FALSE', '0') THEN 0 END"""


def yes(cell: str) -> str:
    return f"coalesce({parse_flag(cell)}, 0)"


def folded_in_form(column: str) -> str:
    synonyms = " ".join(
        f"WHEN {normalize_text(column)} IN ({words}) THEN '{to}'"
        for to, words in _SYNONYMS[column].items()
    )
    return f"CASE {synonyms} ELSE {normalize_text(column)} END"


def folded(column: str) -> str:
    return f"if({missing(column)}, 'NAN', {folded_in_form(column)})"


def month_number(cell: str) -> str:
    return f"""coalesce(list_position(['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO',
        'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'], {displayed(cell)}), 0)"""


def unpivot_fields(table: str, values: dict[str, str], carried: str = "") -> str:
    """A subquery with one row of (field, value) per row of ``table`` and entry of ``values``."""
    parts = (
        f"SELECT '{field}' AS field, ({value})::VARCHAR AS value, {carried} FROM {table}"
        for field, value in values.items()
    )
    return f"({' UNION ALL '.join(parts)})"


def labelled_survey_cte(scope: str = "1") -> str:
    """Defines ``kept`` and ``labelled``, with all statistics taken within ``scope``."""
    return f"""
    kept AS (
        SELECT record_id, municipio_id, {each(folded, CATEGORIES)}, {number("edad")} AS typed_age,
               {parse_flag("adulto_mayor")} AS declared, {each(yes, SELF_REPORTED_FLAGS)}
        FROM survey_records WHERE {folded("genero")} IN ('FEMENINO', 'MASCULINO')),
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY {scope}, producto_que_vende) AS n_product,
               count(*) OVER (PARTITION BY {scope}, nacionalidad) AS n_nationality,
               coalesce(typed_age, median(typed_age) OVER (PARTITION BY {scope})) AS edad,
               producto_que_vende AS folded_product, nacionalidad AS folded_nationality
        FROM kept),
    cleaned AS (
        SELECT * REPLACE (
                   CASE WHEN dense_rank() OVER (PARTITION BY {scope} ORDER BY n_product DESC, folded_product) <= 5
                        THEN folded_product ELSE 'OTROS' END AS producto_que_vende,
                   CASE WHEN n_nationality >= 3 THEN folded_nationality ELSE 'OTRA' END AS nacionalidad),
               coalesce(edad > 60, false)::INT AS adulto_mayor,
               (folded_nationality = 'VENEZOLANA' AND n_nationality >= 3)::INT AS migrante_venezolano,
               coalesce(edad > 60, false)::INT + discapacidad + victima_conflicto + resguardo_indigena AS score
        FROM counted),
    labelled AS (
        SELECT *, CASE WHEN score > median(score) OVER (PARTITION BY {scope}) THEN 'Alto' ELSE 'Bajo' END AS nivel
        FROM cleaned)"""


SURVEY_CTE = labelled_survey_cte()

REQUESTS_CTE = f"""
    checked AS (
        SELECT *, count(*) AS deliveries,
               CASE WHEN genero IS NULL THEN 'missing_genero'
                    WHEN edad IS NULL THEN 'missing_edad'
                    WHEN {parse_integer("edad")} IS NULL THEN 'bad_edad'
                    WHEN nacionalidad IS NULL THEN 'missing_nacionalidad'
                    WHEN producto_que_vende IS NULL THEN 'missing_producto_que_vende' END AS reason
        FROM form_requests GROUP BY ALL),
    requests AS (
        SELECT * REPLACE ({parse_integer("edad")} AS edad, {each(lambda box: f"({box} IS NOT NULL)::INT", FLAGS)})
        FROM checked WHERE reason IS NULL)"""


def _classes(field: str) -> str:
    return f"[e.classes FOR e IN encoders IF e.field = '{field}'][1]"


USABLE_BUNDLES_CTE = f"""
    usable AS (
        SELECT * EXCLUDE (encoders), {", ".join(f"{_classes(name)} AS {name}_classes" for name in CATEGORIES)}
        FROM model_bundles
        WHERE len(features) > 0 AND len(features) = len(weights) AND list_count(features) = len(features)
          AND {" AND ".join(f"{_classes(name)} IS NOT NULL" for name in (*CATEGORIES, "nivel"))}
          AND list_bool_and([coalesce(list_count(e.classes || [e.field]) = len(e.classes) + 1, false)
                             FOR e IN encoders])
          AND list_bool_and([coalesce(isfinite(x), false) FOR x IN weights || [intercept, scaler.mean, scaler.std]])),
    served AS (SELECT * FROM usable WHERE bundle_name = 'current')"""


def scored(table: str, bundles: str = "served") -> str:
    """A subquery that scores the typed rows of ``table`` with each of the usable ``bundles``."""
    codes = {
        name: f"list_position({name}_classes, {normalize_text(name)})"
        for name in CATEGORIES
    }
    values = {name: f"{code} - 1" for name, code in codes.items()} | {
        flag: flag for flag in FLAGS
    }
    values["edad"] = (
        "CASE WHEN isfinite(edad::DOUBLE) THEN (edad - scaler.mean) / coalesce(nullif(scaler.std, 0), 1) END"
    )
    return f"""(
        SELECT *, MAP {{{", ".join(f"'{name}': ({value})::DOUBLE" for name, value in values.items())}}} AS inputs,
               [weights[i] * coalesce(inputs[features[i]], 0) FOR i IN range(1, len(features) + 1)] AS parts,
               list_reduce([intercept] || parts, lambda total, part: total + part) AS margin,
               1 / (1 + exp(least(-margin, 709))) AS p_bajo, 1 - p_bajo AS p_alto,
               CASE WHEN margin > 0 THEN 'Bajo' ELSE 'Alto' END AS prediction,
               CASE WHEN margin > 0 THEN 'No Vulnerable' ELSE 'Vulnerable' END AS display_class,
               {" OR ".join(f"{code} IS NULL" for code in codes.values())} AS was_unknown
        FROM {table}, {bundles})"""


CASES_CTE = "cases AS (SELECT * FROM reviewed_cases WHERE nivel IN ('Alto', 'Bajo'))"
SCORED_CASES_CTE = (
    f"{USABLE_BUNDLES_CTE}, {CASES_CTE}, scored AS MATERIALIZED {scored('cases')}"
)
SCORED_REQUESTS_CTE = (
    f"{USABLE_BUNDLES_CTE}, {REQUESTS_CTE}, scored AS MATERIALIZED {scored('requests')}"
)


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def class_metric(name: str, level: str) -> str:
    """An aggregate for one level's precision, recall or F1."""
    hits = count_if(f"nivel = '{level}' AND prediction = '{level}'")
    true = count_if(f"nivel = '{level}'")
    predicted = count_if(f"prediction = '{level}'")
    precision, recall = (
        f"coalesce({hits} / nullif({base}, 0), 0)" for base in (predicted, true)
    )
    f1 = f"coalesce(2 * {precision} * {recall} / nullif({precision} + {recall}, 0), 0)"
    return {"precision": precision, "recall": recall, "f1": f1}[name]


def weighted_measure(name: str) -> str:
    terms = (
        f"avg((nivel = '{level}')::INT) * {class_metric(name, level)}"
        for level in ("Alto", "Bajo")
    )
    return f"({' + '.join(terms)})"


ACCURACY = "avg((nivel = prediction)::INT)"
