"""Models over the feeds: which trips are urgent, and what a ticket should cost.

Features are built with DataFrame aggregations per trip (tickets, legs, payments joined on
the trip key) and fitted with Spark ML pipelines; training and scoring are split by the
trip's start date, so a model is judged on trips later than those it learned from.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.functions import parse
from roteiro.functions.text import city_key, state_key
from roteiro.plans.trips import latest_trips, trip_key
from roteiro.session import shared_dir
from roteiro.sources.tables import read_table

SPLIT_DAY = datetime.date(2023, 10, 1)
LEAD_SPLITS = [-float("inf"), 0.0, 1.0, 2.0, 3.0, 4.0, 6.0, 8.0, 11.0, 15.0, 22.0, 31.0, 61.0, float("inf")]


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per latest trip version with a real start day: calendar, cost and booking features."""
    trips = latest_trips(spark, tables_dir)
    start, end = parse.date("periodo_data_inicio"), parse.date("periodo_data_fim")
    base = trips.select(
        *S.TRIP_KEY, "viagem_urgente", "codigo_orgao_superior", "codigo_orgao_solicitante", "situacao",
        start.alias("inicio"), F.when(end >= start, F.datediff(end, start)).alias("duracao"),
        F.coalesce(F.size(F.filter(F.split("destinos", ","), lambda x: F.trim(x) != "")), F.lit(0)).alias("n_destinos"),
        F.coalesce(parse.money("valor_diarias").cast("double"), F.lit(0.0)).alias("diarias"),
        F.coalesce(parse.money("valor_passagens").cast("double"), F.lit(0.0)).alias("passagens"))
    base = base.where(F.col("inicio").isNotNull())

    tickets = read_table(spark, tables_dir, "passagem").groupBy(*S.TRIP_KEY).agg(
        F.min(parse.date("data_emissao_compra")).alias("emissao"), F.count(F.lit(1)).alias("n_bilhetes"),
        F.max(F.when(F.upper(F.trim("pais_destino_ida")) != "BRASIL", 1).otherwise(0)).alias("exterior"))
    legs = read_table(spark, tables_dir, "trecho").groupBy(*S.TRIP_KEY).agg(F.count(F.lit(1)).alias("n_trechos"))
    feats = base.join(tickets, S.TRIP_KEY, "left").join(legs, S.TRIP_KEY, "left")
    lead = F.datediff("inicio", "emissao")
    return feats.select(
        "*",
        F.coalesce(lead.cast("double"), F.lit(-1000.0)).alias("antecedencia"),
        F.col("emissao").isNotNull().cast("double").alias("tem_emissao"),
        F.month("inicio").cast("double").alias("mes"), F.dayofweek("inicio").cast("double").alias("dia_semana"),
        F.coalesce("duracao", F.lit(-1)).cast("double").alias("duracao_d"),
        F.coalesce("n_bilhetes", F.lit(0)).cast("double").alias("n_bilhetes_d"),
        F.coalesce("n_trechos", F.lit(0)).cast("double").alias("n_trechos_d"),
        F.coalesce("exterior", F.lit(0)).cast("double").alias("exterior_d"),
        F.col("n_destinos").cast("double").alias("n_destinos_d"))


def urgency_pipeline() -> Pipeline:
    agencies = StringIndexer(inputCols=["codigo_orgao_superior", "codigo_orgao_solicitante", "situacao"],
                             outputCols=["_sup", "_sol", "_sit"], handleInvalid="keep")
    lead = Bucketizer(splits=LEAD_SPLITS, inputCol="antecedencia", outputCol="_lead_b", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_sup", "_sol", "_sit", "_lead_b", "mes", "dia_semana"],
                           outputCols=["_sup_v", "_sol_v", "_sit_v", "_lead_v", "_mes_v", "_dow_v"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["_sup_v", "_sol_v", "_sit_v", "_lead_v", "_mes_v", "_dow_v", "tem_emissao", "duracao_d",
                   "n_bilhetes_d", "n_trechos_d", "exterior_d", "n_destinos_d"],
        outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="urgente", regParam=0.01, elasticNetParam=0.0,
                               maxIter=200, standardization=True)
    return Pipeline(stages=[agencies, lead, onehot, assemble, model])


def urgent_trip_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each later trip is urgent, learned from trips starting before October 2023.

    The urgency flag and its justification are never features, nor is the trip key.
    """
    flag = F.upper(F.trim("viagem_urgente"))
    feats = trip_features(spark, tables_dir).where(flag.isin("SIM", "NÃO")).withColumn(
        "urgente", (flag == "SIM").cast("double"))
    # Model fitting reads its input many times: the features are computed once and stored.
    shared_dir(spark)
    feats = feats.checkpoint()
    train = feats.where(F.col("inicio") < F.lit(SPLIT_DAY))
    score = feats.where(F.col("inicio") >= F.lit(SPLIT_DAY))
    model = urgency_pipeline().fit(train)
    scored = model.transform(score)
    return scored.select(*S.TRIP_KEY, vector_to_array("probability")[1].alias("probabilidade"))


FARE_CATEGORIES = ["rota", "origem_cidade", "destino_cidade", "origem_uf", "destino_uf", "meio", "codigo_orgao_superior"]


def with_usual_fares(rows: DataFrame, train: DataFrame, weight: float = 20.0) -> DataFrame:
    """Adds, for each category column, the mean log fare of its value among training tickets.

    Every value has a number of its own, however many there are. Means of rare values are
    drawn towards the overall mean as if ``weight`` more tickets had it.
    """
    overall = train.agg(F.avg("log_valor")).first()[0] or 0.0
    for c in FARE_CATEGORIES:
        usual = train.groupBy(c).agg(((F.sum("log_valor") + weight * overall) / (F.count(F.lit(1)) + weight)).alias(f"{c}_v"))
        rows = rows.join(usual, c, "left").fillna(overall, f"{c}_v")
    return rows


def fare_pipeline() -> Pipeline:
    lead = Bucketizer(splits=LEAD_SPLITS, inputCol="antecedencia", outputCol="_lead_b", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_lead_b", "mes", "dia_semana"], outputCols=["_lead_v", "_mes_v", "_dow_v"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*[f"{c}_v" for c in FARE_CATEGORIES], "_lead_v", "_mes_v", "_dow_v", "duracao_d", "ida_volta"],
                               outputCol="features", handleInvalid="keep")
    model = RandomForestRegressor(featuresCol="features", labelCol="log_valor", numTrees=30, maxDepth=8,
                                  subsamplingRate=0.8, featureSubsetStrategy="onethird", seed=17)
    return Pipeline(stages=[lead, onehot, assemble, model])


def fare_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted fare of each later ticket from route, dates, purchase lead time and agency.

    Trained on tickets of trips starting before October 2023 (distinct ticket rows with a
    readable positive fare), on the log of the fare; returns the scored tickets with the
    actual and the predicted fare.
    """
    tickets = read_table(spark, tables_dir, "passagem").select(*S.TICKET_COLUMNS).distinct()
    fare = parse.money("valor_da_passagem")
    priced = tickets.where(fare > 0).select(
        *S.TRIP_KEY, trip_key().alias("_k"), fare.alias("valor"),
        city_key("cidade_origem_ida").alias("origem_cidade"), city_key("cidade_destino_ida").alias("destino_cidade"),
        state_key("uf_origem_ida").alias("origem_uf"), state_key("uf_destino_ida").alias("destino_uf"),
        F.coalesce(F.upper(F.trim("meio_de_transporte")), F.lit("?")).alias("meio"),
        F.col("cidade_origem_volta").isNotNull().cast("double").alias("ida_volta"),
        parse.date("data_emissao_compra").alias("emissao"))
    trips = latest_trips(spark, tables_dir).select(
        trip_key().alias("_k"), "codigo_orgao_superior", parse.date("periodo_data_inicio").alias("inicio"),
        parse.date("periodo_data_fim").alias("fim"))
    rows = priced.join(trips.where(F.col("inicio").isNotNull()), "_k").drop("_k")
    rows = rows.select(
        "*", F.concat_ws(" > ", F.coalesce("origem_cidade", F.lit("?")), F.coalesce("destino_cidade", F.lit("?"))).alias("rota"),
        F.log1p(F.col("valor").cast("double")).alias("log_valor"),
        F.coalesce(F.datediff("inicio", "emissao").cast("double"), F.lit(-1000.0)).alias("antecedencia"),
        F.month("inicio").cast("double").alias("mes"), F.dayofweek("inicio").cast("double").alias("dia_semana"),
        F.coalesce(F.datediff("fim", "inicio"), F.lit(-1)).cast("double").alias("duracao_d"))
    rows = rows.fillna({"codigo_orgao_superior": "?", "origem_cidade": "?", "destino_cidade": "?",
                        "origem_uf": "?", "destino_uf": "?"})
    shared_dir(spark)
    rows = rows.checkpoint()
    rows = with_usual_fares(rows, rows.where(F.col("inicio") < F.lit(SPLIT_DAY))).checkpoint()
    train = rows.where(F.col("inicio") < F.lit(SPLIT_DAY))
    score = rows.where(F.col("inicio") >= F.lit(SPLIT_DAY))
    model = fare_pipeline().fit(train)
    return model.transform(score).select(
        *S.TRIP_KEY, "origem_cidade", "destino_cidade", "valor",
        F.round(F.expm1("prediction"), 2).alias("previsto"))
