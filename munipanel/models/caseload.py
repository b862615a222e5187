"""Predict a municipality's beneficiary count from its other indicators.

Caseloads scale with population and vary multiplicatively with the other indicators, so the model
is a ridge regression on a log scale. Preprocessing is part of the pipeline, so a saved model can
score feature rows directly.
"""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY
from munipanel.functions.numbers import finite_or_null

FIRST_SCORED_YEAR = 2024

# Numeric features. The amount paid and the benefit rate are excluded to avoid target leakage.
INPUTS = {
    "in_year": "ano + mes / 12",
    "in_net_jobs": "ln(1 + abs(saldo_emprego))",
    "in_wage": "ln(media_salario_mensal)",
    "in_wealth": "ln(pib_per_capita)",
    "in_gini": "indice_gini",
    "in_population": "ln(populacao)",
    "in_score": "proficiencia_media",
    "in_literacy": "taxa_alfabetizacao",
}
STATE_SLOTS = 512
RIDGE = 0.01


def train(df: DataFrame) -> PipelineModel:
    """Fit the pipeline in two passes over the feature rows."""
    label = F.log("quantidade_beneficiarios")
    stats = df.agg(
        F.max(label).alias("largest"),
        *(
            F.avg(finite_or_null(F.expr(expr))).alias(name)
            for name, expr in INPUTS.items()
        ),
    ).first()
    if stats.largest is None:
        return PipelineModel([_build_sql_transformer("0D AS quantidade_prevista")])

    feature_exprs = [
        _impute_mean_sql(expr, stats[name] or 0.0, name)
        for name, expr in INPUTS.items()
    ]
    feature_stages = [
        _build_sql_transformer(*feature_exprs, "left(id_municipio, 2) AS in_state"),
        FeatureHasher(
            numFeatures=STATE_SLOTS, inputCols=["in_state"], outputCol="in_states"
        ),
        VectorAssembler(inputCols=[*INPUTS, "in_states"], outputCol="features"),
    ]
    train_df = PipelineModel(feature_stages).transform(df).withColumn("label", label)
    regression = LinearRegression(solver="normal", regParam=RIDGE).fit(train_df)
    # Cap predictions at e times the largest training caseload so outliers cannot cause overflow.
    output_stage = _build_sql_transformer(
        f"exp(least(prediction, {stats.largest + 1!r}D)) AS quantidade_prevista"
    )
    return PipelineModel([*feature_stages, regression, output_stage])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the actual and predicted beneficiary counts for each feature row."""
    predictions = model.transform(df)
    return predictions.select(
        *MONTH_KEY, "quantidade_beneficiarios", "quantidade_prevista"
    )


def train_and_score(
    table: DataFrame, model_path: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train on the earlier years of a materialised table, save the model, and score the rest."""
    is_holdout = F.col("ano") >= first_scored_year
    train(table.filter(~is_holdout)).save(model_path)
    return score(PipelineModel.load(model_path), table.filter(is_holdout))


def _impute_mean_sql(expr: str, mean: float, name: str) -> str:
    return f"if(abs({expr}) < double('inf'), {expr}, {mean!r}D) AS {name}"


def _build_sql_transformer(*expressions: str) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")
