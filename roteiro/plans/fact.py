"""The travel fact table: legs paired with tickets, filled, joined to trips and payers.

One lazy plan from the four staged feeds to 37 text columns, one row per matching
(leg, ticket) pair:

    legs     fill placeholder -> title case --+
                                              leg-ticket join -> forward fill --+
    tickets ----------------------------------+                                 trip join --+
    trips    defaults ------------------------------------------------------- --+           payer join
    payments PASSAGEM only -> first per trip in file order -> title case -> default --------+

Rows are ordered by leg file order, then ticket file order. The forward fill runs over that
order across trips (or within each trip, when asked) before the trip and payer joins, so a
ticket can take a value from a row that a later join drops.

Data crosses executors at the leg-ticket join, the fill buckets, and the trip-keyed joins;
the trip and payer joins share one hash partitioning on the trip key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roteiro import schemas as S
from roteiro.functions.text import title_case
from roteiro.operators.fill import forward_fill, line_buckets
from roteiro.operators.order import first_by
from roteiro.session import stored
from roteiro.sources.tables import read_table

# Spark's conditions for a path without a table: nothing there, or a folder without data files.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

ORDER_COLUMNS = ["trecho_arquivo", "trecho_linha", "passagem_arquivo", "passagem_linha"]


class MissingFeedError(RuntimeError):
    """Raised when a feed needed by a run is absent or empty."""

    def __init__(self, missing: list[str]):
        super().__init__("missing or empty feeds: " + ", ".join(missing))
        self.missing = missing


def clean_legs(legs: DataFrame) -> DataFrame:
    """Fill every null leg field with the foreign-place placeholder, then title-case places."""
    filled = legs.fillna(S.FOREIGN_PLACEHOLDER, subset=S.LEG_COLUMNS)
    return filled.withColumns({c: title_case(c) for c in S.LEG_TITLE_COLUMNS})


def ticket_origin_keys(tickets: DataFrame, normalize: bool = False) -> DataFrame:
    """Tickets with their outbound origin as join keys, raw or cleaned like the legs."""
    if not normalize:
        return tickets
    origin = ["pais_origem_ida", "uf_origem_ida", "cidade_origem_ida"]
    filled = tickets.fillna(S.FOREIGN_PLACEHOLDER, subset=origin)
    return filled.withColumns({c: title_case(c) for c in ("pais_origem_ida", "cidade_origem_ida")})


def join_legs_tickets(legs: DataFrame, tickets: DataFrame, normalize_ticket_keys: bool = False,
                      scope: Sequence[str] = ()) -> DataFrame:
    """Pair every cleaned leg with every ticket of its trip that departs from the leg's origin.

    The match is exact on the trip key and on the leg's origin city, state and country
    against the ticket's outbound origin; a null never matches. m legs and n tickets of one
    trip and origin give m x n rows. Returns the 13 leg fact columns, the four ticket fact
    columns as raw text, and both rows' file and line.
    """
    scope = list(scope)
    left = clean_legs(legs).select(
        *scope, *S.LEG_FACT_COLUMNS,
        F.col("arquivo").alias("trecho_arquivo"), F.col("linha").alias("trecho_linha"))
    t = ticket_origin_keys(tickets, normalize_ticket_keys)
    right = t.select(
        *[F.col(c).alias(f"_t_{c}") for c in scope],
        F.col("id_viagem").alias("_t_id"), F.col("numero_da_proposta").alias("_t_prop"),
        F.col("cidade_origem_ida").alias("_t_cidade"), F.col("uf_origem_ida").alias("_t_uf"),
        F.col("pais_origem_ida").alias("_t_pais"),
        *S.TICKET_FACT_COLUMNS,
        F.col("arquivo").alias("passagem_arquivo"), F.col("linha").alias("passagem_linha"))
    cond = ((left.id_viagem == right._t_id) & (left.numero_da_proposta == right._t_prop)
            & (left.origem_cidade == right._t_cidade) & (left.origem_uf == right._t_uf)
            & (left.origem_pais == right._t_pais))
    for c in scope:
        cond = cond & (left[c] == right[f"_t_{c}"])
    pairs = left.join(right, cond, "inner")
    return pairs.select(*scope, *S.LEG_FACT_COLUMNS, *S.TICKET_FACT_COLUMNS, *ORDER_COLUMNS)


def fill_ticket_values(pairs: DataFrame, within_trip: bool = False, scope: Sequence[str] = ()) -> DataFrame:
    """Forward-fill the ticket fare, fee and issue date/time over leg-then-ticket order.

    Across trips by default; within each trip key when ``within_trip``. ``scope`` columns
    (such as the archive of a delivery) separate independent fact builds.
    """
    if within_trip:  # a trip has few rows, and the joins that follow need the same partitioning
        return forward_fill(pairs, S.TICKET_FACT_COLUMNS, ORDER_COLUMNS, partition_by=[*scope, *S.TRIP_KEY])
    # The fill reads the pairs twice; storing them runs the leg-ticket join once.
    return forward_fill(stored(pairs, "leg-ticket-pairs"), S.TICKET_FACT_COLUMNS, ORDER_COLUMNS,
                        buckets=line_buckets("trecho_arquivo", "trecho_linha"), partition_by=list(scope))


def trips_with_defaults(trips: DataFrame) -> DataFrame:
    """Trip attributes of the fact, with defaults for missing texts; every row kept."""
    return trips.select(*S.TRIP_KEY, *S.TRIP_FACT_COLUMNS,
                        F.col("arquivo").alias("viagem_arquivo"),
                        F.col("linha").alias("viagem_linha")).fillna(S.TRIP_DEFAULTS)


def first_ticket_payers(payments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per trip key, the first payment of type exactly 'PASSAGEM' in file order, whole.

    A null proposal number is a key value of its own. Payment type and amount are dropped.
    """
    tickets_paid = payments.where(F.col("tipo_pagamento") == S.TICKET_PAYMENT_TYPE)
    return first_by(tickets_paid, list(scope) + S.TRIP_KEY, ["arquivo", "linha"],
                    columns=S.PAYER_COLUMNS + ["arquivo", "linha"])


def fact_payers(payments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The payer attributes of the fact: first ticket payer, names title-cased, default name."""
    payers = first_ticket_payers(payments, scope)
    named = payers.withColumns({
        "nome_orgao_superior": title_case("nome_orgao_superior"),
        "nome_orgao_pagador": F.coalesce(title_case("nome_orgao_pagador"), F.lit(S.NO_PAYER_NAME)),
    })
    return named.select(*scope, *S.TRIP_KEY, *S.PAYER_COLUMNS)


def build_fact(legs: DataFrame, tickets: DataFrame, trips: DataFrame, payments: DataFrame,
               normalize_ticket_keys: bool = False, fill_within_trip: bool = False,
               keep_order: bool = False, scope: Sequence[str] = ()) -> DataFrame:
    """The 37-column travel fact of four feed DataFrames.

    ``keep_order`` adds ``_ordem``, a struct that sorts rows into fact order (leg file
    order, ticket file order, trip file order). ``scope`` columns, present in all four
    feeds, split the input into independent deliveries: every join, the fill and the payer
    choice stay within one scope value, and the scope columns lead the output.
    """
    scope = list(scope)
    pairs = join_legs_tickets(legs, tickets, normalize_ticket_keys, scope)
    filled = fill_ticket_values(pairs, within_trip=fill_within_trip, scope=scope)
    return fact_of_pairs(filled, trips, payments, keep_order, scope)


def fact_of_pairs(filled: DataFrame, trips: DataFrame, payments: DataFrame, keep_order: bool = False,
                  scope: Sequence[str] = ()) -> DataFrame:
    """The fact of filled leg-ticket pairs: each joined to its trip's rows and ticket payer."""
    scope = list(scope)
    keys = scope + S.TRIP_KEY
    trips_part = trips.select(*scope, *S.TRIP_KEY, *S.TRIP_FACT_COLUMNS,
                              F.col("arquivo").alias("viagem_arquivo"),
                              F.col("linha").alias("viagem_linha")).fillna(S.TRIP_DEFAULTS)
    with_trips = filled.join(trips_part, keys, "inner")
    fact = with_trips.join(fact_payers(payments, scope), keys, "inner")
    extra = [F.struct(*ORDER_COLUMNS, "viagem_arquivo", "viagem_linha").alias("_ordem")] if keep_order else []
    return fact.select(*scope, *S.FACT_COLUMNS, *extra)


def require_feeds(spark: SparkSession, tables_dir: str, names=("trecho", "passagem", "viagem", "pagamento")) -> dict:
    """Read the named feeds, stopping with an error that names every absent or empty one.

    Emptiness is probed in one job that reads at most one row of each feed.
    """
    frames, missing = {}, []
    for name in names:
        try:
            frames[name] = read_table(spark, tables_dir, name)
        except AnalysisException as err:
            if err.getCondition() not in NO_TABLE:
                raise
            missing.append(name)
    if frames:
        probes = [df.select(F.lit(name).alias("feed")).limit(1) for name, df in frames.items()]
        present = {r["feed"] for r in reduce(DataFrame.unionByName, probes).collect()}
        missing += [name for name in frames if name not in present]
    if missing:
        raise MissingFeedError(sorted(missing, key=list(names).index))
    return frames


def _fact_of_dir(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    f = require_feeds(spark, tables_dir)
    return build_fact(f["trecho"], f["passagem"], f["viagem"], f["pagamento"], **options)


def travel_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The travel fact of the staged feeds in ``tables_dir``, as the transform defines it."""
    return _fact_of_dir(spark, tables_dir)


def travel_fact_normalized_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The travel fact with ticket origins cleaned like the legs before the leg-ticket join,
    so case differences and missing states no longer drop rows."""
    return _fact_of_dir(spark, tables_dir, normalize_ticket_keys=True)


def travel_fact_fill_within_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The travel fact with the ticket forward fill confined to rows of the same trip."""
    return _fact_of_dir(spark, tables_dir, fill_within_trip=True)


def join_leg_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The many-to-many leg-ticket pairs at the heart of the fact, with both rows' provenance."""
    legs = read_table(spark, tables_dir, "trecho")
    tickets = read_table(spark, tables_dir, "passagem")
    return join_legs_tickets(legs, tickets)


def first_ticket_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip, the first 'PASSAGEM' payment in file order: the paying agency and unit."""
    return first_ticket_payers(read_table(spark, tables_dir, "pagamento"))


def forward_fill_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with fare, fee and issue date/time filled from the nearest earlier ticket in
    file order, across the whole table."""
    tickets = read_table(spark, tables_dir, "passagem")
    cols = S.TICKET_COLUMNS + ["arquivo", "linha"]
    return forward_fill(tickets.select(*cols), S.TICKET_FACT_COLUMNS, ["arquivo", "linha"],
                        buckets=line_buckets())


def title_case_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw place value of the legs beside its title-cased form."""
    legs = read_table(spark, tables_dir, "trecho")
    values = legs.select(F.explode(F.array(*S.LEG_TITLE_COLUMNS)).alias("valor")).where("valor IS NOT NULL")
    return values.distinct().select("valor", title_case("valor").alias("titulo"))


def _title_sql(c: str) -> str:
    from roteiro.plans import sqlparts as Q

    return Q.title(c)


def fact_ctes(normalize_ticket_keys: bool = False, fill_within_trip: bool = False,
              tables: dict | None = None) -> dict[str, str]:
    """The fact's steps as DuckDB common table expressions, by name, in dependency order.

    ``tables`` may replace feed table names with subqueries.
    """
    from roteiro.plans import sqlparts as Q

    src = {t: t for t in ("trecho", "passagem", "viagem", "pagamento")}
    src.update(tables or {})
    ph = S.FOREIGN_PLACEHOLDER
    leg_cols = []
    for c in S.LEG_COLUMNS:
        filled = f"coalesce({c}, '{ph}')"
        leg_cols.append(f"{Q.title(filled) if c in S.LEG_TITLE_COLUMNS else filled} AS {c}")
    if normalize_ticket_keys:
        t_pais = Q.title(f"coalesce(pais_origem_ida, '{ph}')")
        t_uf = f"coalesce(uf_origem_ida, '{ph}')"
        t_cid = Q.title(f"coalesce(cidade_origem_ida, '{ph}')")
    else:
        t_pais, t_uf, t_cid = "pais_origem_ida", "uf_origem_ida", "cidade_origem_ida"
    part = "PARTITION BY id_viagem, numero_da_proposta " if fill_within_trip else ""
    fills = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in S.TICKET_FACT_COLUMNS)
    trip_cols = ", ".join(f"coalesce({c}, '{S.TRIP_DEFAULTS[c]}') AS {c}" if c in S.TRIP_DEFAULTS else c
                          for c in S.TRIP_FACT_COLUMNS)
    return {
        "legs": f"SELECT {', '.join(leg_cols)}, arquivo AS la, linha AS ll FROM {src['trecho']}",
        "tickets": f"""SELECT id_viagem AS t_id, numero_da_proposta AS t_prop, {t_pais} AS t_pais, {t_uf} AS t_uf,
                   {t_cid} AS t_cid, {', '.join(S.TICKET_FACT_COLUMNS)}, arquivo AS ta, linha AS tl FROM {src['passagem']}""",
        "pairs": """SELECT * FROM legs l JOIN tickets t ON l.id_viagem = t.t_id AND l.numero_da_proposta = t.t_prop
          AND l.origem_cidade = t.t_cid AND l.origem_uf = t.t_uf AND l.origem_pais = t.t_pais""",
        "filled": f"""SELECT {', '.join(S.LEG_FACT_COLUMNS)}, {fills} FROM pairs
           WINDOW w AS ({part}ORDER BY la, ll, ta, tl ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
        "trips": f"SELECT id_viagem, numero_da_proposta, {trip_cols} FROM {src['viagem']}",
        "payers": f"""SELECT id_viagem, numero_da_proposta, codigo_orgao_superior,
                  {Q.title('nome_orgao_superior')} AS nome_orgao_superior, codigo_orgao_pagador,
                  coalesce({Q.title('nome_orgao_pagador')}, '{S.NO_PAYER_NAME}') AS nome_orgao_pagador,
                  codigo_unidade_gestora_pagadora, nome_unidade_gestora_pagadora
           FROM (SELECT *, row_number() OVER (PARTITION BY id_viagem, numero_da_proposta ORDER BY arquivo, linha) AS rn
                 FROM {src['pagamento']} WHERE tipo_pagamento = '{S.TICKET_PAYMENT_TYPE}') WHERE rn = 1""",
    }


def with_ctes(ctes: dict[str, str], names: list[str], select: str) -> str:
    """A query over the named steps (each kept with the steps before it that it reads)."""
    return "WITH " + ",\n".join(f"{n} AS ({ctes[n]})" for n in names) + "\n" + select


def fact_sql(normalize_ticket_keys: bool = False, fill_within_trip: bool = False, tables: dict | None = None) -> str:
    """DuckDB SQL of the fact; ``tables`` may replace feed table names with subqueries."""
    ctes = fact_ctes(normalize_ticket_keys, fill_within_trip, tables)
    return with_ctes(ctes, list(ctes), f"""SELECT {', '.join(S.FACT_COLUMNS)}
FROM filled JOIN trips USING (id_viagem, numero_da_proposta) JOIN payers USING (id_viagem, numero_da_proposta)""")


# Reference SQL (DuckDB) of the fact and its two variants, over the staged feed tables.
TRAVEL_FACT_SQL = fact_sql()
TRAVEL_FACT_NORMALIZED_KEYS_SQL = fact_sql(normalize_ticket_keys=True)
TRAVEL_FACT_FILL_WITHIN_TRIP_SQL = fact_sql(fill_within_trip=True)

# Reference SQL of the leg-ticket pairs.
JOIN_LEG_TICKET_SQL = with_ctes(fact_ctes(), ["legs", "tickets", "pairs"], f"""
SELECT {', '.join(S.LEG_FACT_COLUMNS + S.TICKET_FACT_COLUMNS)},
       la AS trecho_arquivo, ll AS trecho_linha, ta AS passagem_arquivo, tl AS passagem_linha FROM pairs""")

# Reference SQL of the first ticket payment per trip.
FIRST_TICKET_PAYER_SQL = f"""
SELECT {', '.join(S.TRIP_KEY + S.PAYER_COLUMNS)}, arquivo, linha FROM (
  SELECT *, row_number() OVER (PARTITION BY id_viagem, numero_da_proposta ORDER BY arquivo, linha) AS rn
  FROM pagamento WHERE tipo_pagamento = '{S.TICKET_PAYMENT_TYPE}') WHERE rn = 1
"""

# Reference SQL of the whole-table ticket forward fill in file order.
FORWARD_FILL_SQL = f"""
SELECT {', '.join(c for c in S.TICKET_COLUMNS if c not in S.TICKET_FACT_COLUMNS)},
       {', '.join(f'last_value({c} IGNORE NULLS) OVER w AS {c}' for c in S.TICKET_FACT_COLUMNS)},
       arquivo, linha
FROM passagem WINDOW w AS (ORDER BY arquivo, linha ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Reference SQL of the title-cased place values of the legs.
TITLE_CASE_SQL = f"""
SELECT valor, {_title_sql('valor')} AS titulo FROM (
  SELECT DISTINCT unnest([{', '.join(S.LEG_TITLE_COLUMNS)}]) AS valor FROM trecho) WHERE valor IS NOT NULL
"""


def filled_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs with every null field set to the foreign-place placeholder, places title-cased."""
    return clean_legs(read_table(spark, tables_dir, "trecho"))


def trips_with_text_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with per-column defaults for missing urgency reasons, titles, roles and tax ids."""
    trips = read_table(spark, tables_dir, "viagem")
    return trips.fillna(S.TRIP_DEFAULTS)


def ticket_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose type is exactly 'PASSAGEM' (case-sensitive; nulls fail)."""
    return read_table(spark, tables_dir, "pagamento").where(F.col("tipo_pagamento") == S.TICKET_PAYMENT_TYPE)


def pairs_without_place_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leg-ticket pairs with the ticket's twelve place columns, its transport mode and the
    legs' per-diem count dropped, as the fact keeps them."""
    legs = clean_legs(read_table(spark, tables_dir, "trecho"))
    tickets = read_table(spark, tables_dir, "passagem").drop("meio_de_transporte")
    keys = ["cidade_origem_ida", "uf_origem_ida", "pais_origem_ida"]
    t = tickets.select(*[F.col(c).alias(f"_t_{c}") for c in S.TRIP_KEY + keys], *[c for c in tickets.columns
                                                                                  if c not in S.TRIP_KEY + ["arquivo", "linha"]],
                       F.col("arquivo").alias("passagem_arquivo"), F.col("linha").alias("passagem_linha"))
    cond = [legs[c] == t[f"_t_{c}"] for c in S.TRIP_KEY] + [
        legs.origem_cidade == t._t_cidade_origem_ida, legs.origem_uf == t._t_uf_origem_ida,
        legs.origem_pais == t._t_pais_origem_ida]
    joined = legs.join(t, cond)
    dropped = [c for c in S.TICKET_COLUMNS[3:15]] + ["numero_diarias"] + [f"_t_{c}" for c in S.TRIP_KEY + keys]
    return joined.drop(*dropped).withColumnsRenamed({"arquivo": "trecho_arquivo", "linha": "trecho_linha"})


def renamed_trip_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips of each downloaded archive with portal headers renamed to column names."""
    from roteiro.sources import archives as A

    members = A.feed_members(read_table(spark, tables_dir, "pacotes"), [S.FEED_FILES["viagem"]])
    return A.trips_by_header(stored(A.member_records(members), "trip-records"))  # read for the header and for the rows


def _filled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    legs = read_table(spark, tables_dir, "trecho")
    tickets = read_table(spark, tables_dir, "passagem")
    return fill_ticket_values(join_legs_tickets(legs, tickets))


def join_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled leg-ticket pairs joined to every trip row of their trip key, with defaults."""
    trips = trips_with_defaults(read_table(spark, tables_dir, "viagem"))
    joined = _filled_pairs(spark, tables_dir).join(trips, S.TRIP_KEY, "inner")
    return joined.select(*S.LEG_FACT_COLUMNS, *S.TICKET_FACT_COLUMNS, *S.TRIP_FACT_COLUMNS)


def join_payer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled leg-ticket pairs joined to their trip's first ticket payer (named, defaulted)."""
    joined = _filled_pairs(spark, tables_dir).join(fact_payers(read_table(spark, tables_dir, "pagamento")),
                                                   S.TRIP_KEY, "inner")
    return joined.select(*S.LEG_FACT_COLUMNS, *S.TICKET_FACT_COLUMNS, *S.PAYER_COLUMNS)


def _parts_sql() -> dict:
    ctes = fact_ctes()
    steps = ["legs", "tickets", "pairs", "filled"]
    trips = ", ".join(f"coalesce({c}, '{S.TRIP_DEFAULTS[c]}') AS {c}" if c in S.TRIP_DEFAULTS else c
                      for c in S.TRIP_COLUMNS)
    legs = ctes["legs"].replace("arquivo AS la, linha AS ll", "arquivo, linha")
    return {
        "fill_all": legs,
        "fill_columns": f"SELECT {trips}, arquivo, linha FROM viagem",
        "filter_equals": f"SELECT * FROM pagamento WHERE tipo_pagamento = '{S.TICKET_PAYMENT_TYPE}'",
        "join_trip": with_ctes(ctes, steps + ["trips"], f"""SELECT {', '.join(S.LEG_FACT_COLUMNS + S.TICKET_FACT_COLUMNS + S.TRIP_FACT_COLUMNS)}
FROM filled JOIN trips USING (id_viagem, numero_da_proposta)"""),
        "join_payer": with_ctes(ctes, steps + ["payers"], f"""SELECT {', '.join(S.LEG_FACT_COLUMNS + S.TICKET_FACT_COLUMNS + S.PAYER_COLUMNS)}
FROM filled JOIN payers USING (id_viagem, numero_da_proposta)"""),
    }


# Reference SQL (DuckDB) of the fact's building steps run on their own.
PART_SQL = _parts_sql()
FILL_ALL_SQL = PART_SQL["fill_all"]
FILL_COLUMNS_SQL = PART_SQL["fill_columns"]
FILTER_EQUALS_SQL = PART_SQL["filter_equals"]
JOIN_TRIP_SQL = PART_SQL["join_trip"]
JOIN_PAYER_SQL = PART_SQL["join_payer"]
DROP_COLUMNS_SQL = JOIN_LEG_TICKET_SQL
