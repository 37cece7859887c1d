"""Campaign jobs: profit at cut-offs, the profit curve, the optimal cut-off, simple
policies, business scenarios, budget caps and the campaign policy table.

Every job builds one score table from ``scored_customers`` and derives all its
thresholds from it in a single pass (see ``attrition.operators.profit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import preset
from attrition.operators import metrics as M
from attrition.operators import profit as P
from attrition.sources.sinks import output_dir, write_report
from attrition.sources.tables import read_table

GROUP = ["scope", "method"]
ECON = ["contacted", "contacted_share", "churners_contacted", "capture_rate", "cost", "revenue", "net_profit", "profit_per_1000"]


def _score_table(spark: SparkSession, data_dir: str, scopes=("oof", "test"), methods=None) -> DataFrame:
    long = M.long_scores(read_table(spark, data_dir, "scored_customers"))
    long = long.filter(F.col("scope").isin(list(scopes)))
    if methods:
        long = long.filter(F.col("method").isin(list(methods)))
    return M.score_table(long, GROUP)


def _oof_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score table of the out-of-fold production scores, as one group."""
    st = _score_table(spark, data_dir, scopes=("oof",), methods=("selected",))
    return st.drop(*GROUP)


def profit_at_threshold(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (preset.CHAMPION_THRESHOLD,),
    scopes: Sequence[str] = ("oof", "test"),
    methods: Sequence[str] = ("selected",),
    offer_cost: float = preset.OFFER_COST,
    success_rate: float = preset.SUCCESS_RATE,
) -> DataFrame:
    """Who is contacted at each cut-off, churners reached, cost, value and profit."""
    st = _score_table(spark, data_dir, scopes, methods)
    pt = P.with_economics(P.profit_table(st, GROUP, thresholds), offer_cost, success_rate)
    return pt.select(*GROUP, "threshold", "contacted", "contacted_share", "churners_contacted",
                     "capture_rate", "cost", "revenue", "net_profit", "profit_per_1000")


def _curve(st: DataFrame, by: Sequence[str], success_rates: Sequence[float], costs: Sequence[float]) -> DataFrame:
    g = P.grid()
    pt = P.with_grid_index(P.profit_table(st, by, g), g)
    spark = st.sparkSession
    scen = spark.createDataFrame(
        [(float(s), float(c)) for s in success_rates for c in costs], "success_rate double, offer_cost double"
    )
    pt = pt.crossJoin(F.broadcast(scen))
    return P.with_economics(pt, F.col("offer_cost"), F.col("success_rate"))


def profit_curve(
    spark: SparkSession,
    data_dir: str,
    success_rates: Sequence[float] = (preset.SUCCESS_RATE,),
    offer_cost: float = preset.OFFER_COST,
) -> DataFrame:
    """Net profit at every point of the 100-point grid, per offer success rate."""
    curve = _curve(_oof_selected(spark, data_dir), [], success_rates, [offer_cost])
    return curve.select("success_rate", "grid_index", "threshold", "contacted", "churners_contacted",
                        "capture_rate", "cost", "revenue", "net_profit", "profit_per_1000")


def _optimal(st: DataFrame) -> DataFrame:
    curve = _curve(st, GROUP, [preset.SUCCESS_RATE], [preset.OFFER_COST])
    return P.best_grid_point(curve, GROUP)


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid cut-off with the highest net profit per scope and method."""
    best = _optimal(_score_table(spark, data_dir))
    return best.select(*GROUP, "grid_index", "threshold", "contacted", "contacted_share", "capture_rate",
                       "net_profit", "profit_per_1000")


def policy_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per 1,000 customers of contact-all, contact-none, 0.5 and the optimum."""
    st = _score_table(spark, data_dir)
    fixed = {"contact_all": 0.0, "contact_none": 1.01, "default": 0.5}
    pt = P.with_economics(P.profit_table(st, GROUP, list(fixed.values())), preset.OFFER_COST, preset.SUCCESS_RATE)
    names = spark.createDataFrame([(k, v) for k, v in fixed.items()], "policy string, threshold double")
    simple = pt.join(F.broadcast(names), "threshold").select(*GROUP, "policy", "threshold", "contacted", "profit_per_1000")
    best = _optimal(st).select(*GROUP, F.lit("optimal").alias("policy"), "threshold", "contacted", "profit_per_1000")
    return simple.unionByName(best)


SCENARIO_SUCCESS = (0.2, 0.3, 0.4)
SCENARIO_COST = (40.0, 50.0, 60.0)


def profit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best grid cut-off under each (success rate, offer cost) scenario."""
    curve = _curve(_oof_selected(spark, data_dir), [], SCENARIO_SUCCESS, SCENARIO_COST)
    best = P.best_grid_point(curve, ["success_rate", "offer_cost"])
    return best.select("success_rate", "offer_cost", "grid_index", "threshold", "contacted_share",
                       "capture_rate", "net_profit", "profit_per_1000")


def sensitivity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-by-success-rate matrix of the best profit per 1,000 customers."""
    sens = profit_sensitivity(spark, data_dir)
    wide = sens.groupBy("offer_cost").pivot("success_rate", list(SCENARIO_SUCCESS)).agg(F.first("profit_per_1000"))
    return wide.select(
        "offer_cost",
        *[F.col(f"`{s}`").alias(f"success_{int(round(s * 100))}") for s in SCENARIO_SUCCESS],
    )


BUDGETS = {"budget_top30": 0.70, "budget_top20": 0.80}


def _budget_cutoffs(st: DataFrame, by: Sequence[str]) -> DataFrame:
    spark = st.sparkSession
    qs = M.exact_quantiles(st, by, list(BUDGETS.values()))
    names = spark.createDataFrame([(k, v) for k, v in BUDGETS.items()], "strategy string, q double")
    return qs.join(F.broadcast(names), "q").select(*by, "strategy", F.col("value").alias("threshold"))


def budget_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns contacting about the top 30% and top 20% of scores per scope."""
    st = _score_table(spark, data_dir, methods=("selected",)).drop("method")
    cuts = _budget_cutoffs(st, ["scope"])
    pt = P.with_economics(P.profit_at_cutoffs(st, ["scope"], cuts), preset.OFFER_COST, preset.SUCCESS_RATE)
    return pt.select(
        "scope", "strategy", F.col("threshold").alias("cutoff"), "contacted",
        F.col("contacted_share").alias("contact_rate"), "capture_rate",
        F.when(F.col("contacted") > 0, F.col("churners_contacted") / F.col("contacted")).otherwise(0.0).alias("precision"),
        "net_profit", "profit_per_1000",
    )


def threshold_policy(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The campaign policy table from out-of-fold scores, written with its tier bounds."""
    champion = read_table(spark, data_dir, "model_versions").filter(F.col("role") == "champion").orderBy(F.desc("created_at"))
    econ = champion.select("offer_cost", "success_rate").limit(1)
    st = _oof_selected(spark, data_dir)
    g = P.grid()
    curve = P.with_grid_index(P.profit_table(st, [], g), g).crossJoin(F.broadcast(econ))
    curve = P.with_economics(curve, F.col("offer_cost"), F.col("success_rate"))
    best = P.best_grid_point(curve, []).withColumn("strategy", F.lit("profit_optimal"))
    fixed = spark.createDataFrame(
        [("contact_all", 0.0), ("contact_none", 1.01), ("default", 0.5)], "strategy string, threshold double"
    )
    cuts = _budget_cutoffs(st, []).unionByName(fixed)
    others = P.profit_at_cutoffs(st, [], cuts).crossJoin(F.broadcast(econ))
    others = P.with_economics(others, F.col("offer_cost"), F.col("success_rate"))
    cols = ["strategy", "threshold", *ECON]
    names = spark.createDataFrame([(n,) for n in ("profit_optimal", *BUDGETS, "contact_all", "contact_none", "default")], "strategy string")
    found = best.select(*cols).unionByName(others.select(*cols))
    policy = names.join(found, "strategy", "left").na.fill(0, ECON).select(*cols)
    tiers = best.select(
        F.col("threshold").alias("high_from"), (F.col("threshold") / 2).alias("medium_from"), F.lit(0.0).alias("low_from")
    )
    out = output_dir(policy, report_dir, "threshold_policy")
    write_report(policy, f"{out}/policy")
    write_report(tiers, f"{out}/tiers")
    return policy


_OOF_SELECTED_SQL = """
s AS (SELECT prob_selected AS p, y_true AS y, 12.0 * MonthlyCharges AS v FROM scored_customers
      WHERE split IN ('train', 'val')),
tot AS (SELECT count(*) AS n, coalesce(sum(y), 0) AS npos FROM s)"""

_GRID_SQL = "g AS (SELECT i::INTEGER AS grid_index, 0.01::DOUBLE + i * (0.98::DOUBLE / 99) AS threshold FROM range(100) t(i))"

PROFIT_CURVE_SQL = f"""
WITH {_OOF_SELECTED_SQL}, {_GRID_SQL},
c AS (
  SELECT g.grid_index, g.threshold, count(s.p)::BIGINT AS contacted,
         coalesce(sum(s.y), 0)::BIGINT AS churners_contacted,
         coalesce(sum(s.y * s.v), 0) AS churn_value
  FROM g LEFT JOIN s ON s.p >= g.threshold GROUP BY g.grid_index, g.threshold
)
SELECT 0.3 AS success_rate, c.grid_index, c.threshold, c.contacted, c.churners_contacted,
       CASE WHEN tot.npos > 0 THEN c.churners_contacted / tot.npos ELSE 0.0 END AS capture_rate,
       50.0 * c.contacted AS cost, 0.3 * c.churn_value AS revenue,
       0.3 * c.churn_value - 50.0 * c.contacted AS net_profit,
       CASE WHEN tot.n > 0 THEN (0.3 * c.churn_value - 50.0 * c.contacted) * 1000.0 / tot.n ELSE 0.0 END AS profit_per_1000
FROM c CROSS JOIN tot ORDER BY grid_index
"""

_ALL_LONG_SQL = """
long AS (
  SELECT CASE WHEN split IN ('train', 'val') THEN 'oof' WHEN split = 'test' THEN 'test' END AS scope,
         m.method, y_true AS y, 12.0 * MonthlyCharges AS v,
         CASE m.method WHEN 'uncal' THEN prob_uncal WHEN 'sigmoid' THEN prob_sigmoid
                       WHEN 'isotonic' THEN prob_isotonic ELSE prob_selected END AS p
  FROM scored_customers
  CROSS JOIN (VALUES ('uncal'), ('sigmoid'), ('isotonic'), ('selected')) AS m(method)
  WHERE split IN ('train', 'val', 'test')
),
tot AS (SELECT scope, method, count(*) AS n, sum(y) AS npos FROM long GROUP BY scope, method)"""

OPTIMAL_THRESHOLD_SQL = f"""
WITH {_ALL_LONG_SQL}, {_GRID_SQL},
c AS (
  SELECT tot.scope, tot.method, tot.n, tot.npos, g.grid_index, g.threshold,
         (SELECT count(*) FROM long l WHERE l.scope = tot.scope AND l.method = tot.method AND l.p >= g.threshold) AS contacted,
         (SELECT coalesce(sum(l.y), 0) FROM long l WHERE l.scope = tot.scope AND l.method = tot.method AND l.p >= g.threshold) AS cc,
         (SELECT coalesce(sum(l.y * l.v), 0) FROM long l WHERE l.scope = tot.scope AND l.method = tot.method AND l.p >= g.threshold) AS cv
  FROM tot CROSS JOIN g
),
e AS (
  SELECT *, 0.3 * cv - 50.0 * contacted AS net_profit,
         row_number() OVER (PARTITION BY scope, method ORDER BY round(0.3 * cv - 50.0 * contacted, 2) DESC, grid_index) AS r
  FROM c
)
SELECT scope, method, grid_index, threshold, contacted::BIGINT AS contacted,
       CASE WHEN n > 0 THEN contacted / n ELSE 0.0 END AS contacted_share,
       CASE WHEN npos > 0 THEN cc / npos ELSE 0.0 END AS capture_rate,
       net_profit, CASE WHEN n > 0 THEN net_profit * 1000.0 / n ELSE 0.0 END AS profit_per_1000
FROM e WHERE r = 1 ORDER BY scope, method
"""

POLICY_BASELINES_SQL = f"""
WITH {_ALL_LONG_SQL}, {_GRID_SQL},
pts AS (
  SELECT 'contact_all' AS policy, 0.0 AS threshold, NULL AS grid_index UNION ALL
  SELECT 'contact_none', 1.01, NULL UNION ALL SELECT 'default', 0.5, NULL UNION ALL
  SELECT 'grid', threshold, grid_index FROM g
),
c AS (
  SELECT tot.scope, tot.method, tot.n, pts.policy, pts.threshold, pts.grid_index,
         count(l.p) AS contacted, coalesce(sum(l.y * l.v), 0) AS cv
  FROM tot CROSS JOIN pts
  LEFT JOIN long l ON l.scope = tot.scope AND l.method = tot.method AND l.p >= pts.threshold
  GROUP BY ALL
),
e AS (SELECT *, 0.3 * cv - 50.0 * contacted AS net FROM c),
best AS (
  SELECT *, row_number() OVER (PARTITION BY scope, method ORDER BY round(net, 2) DESC, grid_index) AS r
  FROM e WHERE policy = 'grid'
)
SELECT scope, method, policy, threshold::DOUBLE AS threshold, contacted::BIGINT AS contacted,
       CASE WHEN n > 0 THEN net * 1000.0 / n ELSE 0.0 END AS profit_per_1000
FROM e WHERE policy <> 'grid'
UNION ALL
SELECT scope, method, 'optimal', threshold, contacted::BIGINT, CASE WHEN n > 0 THEN net * 1000.0 / n ELSE 0.0 END
FROM best WHERE r = 1
ORDER BY scope, method, policy
"""

PROFIT_AT_THRESHOLD_SQL = f"""
WITH {_ALL_LONG_SQL}
SELECT tot.scope, tot.method, 0.1882 AS threshold, count(l.p)::BIGINT AS contacted,
       CASE WHEN tot.n > 0 THEN count(l.p) / tot.n ELSE 0.0 END AS contacted_share,
       coalesce(sum(l.y), 0)::BIGINT AS churners_contacted,
       CASE WHEN tot.npos > 0 THEN coalesce(sum(l.y), 0) / tot.npos ELSE 0.0 END AS capture_rate,
       50.0 * count(l.p) AS cost, 0.3 * coalesce(sum(l.y * l.v), 0) AS revenue,
       0.3 * coalesce(sum(l.y * l.v), 0) - 50.0 * count(l.p) AS net_profit,
       CASE WHEN tot.n > 0 THEN (0.3 * coalesce(sum(l.y * l.v), 0) - 50.0 * count(l.p)) * 1000.0 / tot.n ELSE 0.0 END
         AS profit_per_1000
FROM tot LEFT JOIN long l ON l.scope = tot.scope AND l.method = tot.method AND l.p >= 0.1882
WHERE tot.method = 'selected'
GROUP BY tot.scope, tot.method, tot.n, tot.npos ORDER BY ALL
"""

PROFIT_SENSITIVITY_SQL = f"""
WITH {_OOF_SELECTED_SQL}, {_GRID_SQL},
sc AS (SELECT s::DOUBLE AS success_rate, c::DOUBLE AS offer_cost
       FROM (VALUES (0.2), (0.3), (0.4)) a(s) CROSS JOIN (VALUES (40.0), (50.0), (60.0)) b(c)),
c AS (
  SELECT g.grid_index, g.threshold, count(s.p) AS contacted, coalesce(sum(s.y), 0) AS cc, coalesce(sum(s.y * s.v), 0) AS cv
  FROM g LEFT JOIN s ON s.p >= g.threshold GROUP BY g.grid_index, g.threshold
),
e AS (
  SELECT sc.*, c.*, sc.success_rate * c.cv - sc.offer_cost * c.contacted AS net_profit,
         row_number() OVER (PARTITION BY sc.success_rate, sc.offer_cost
                            ORDER BY round(sc.success_rate * c.cv - sc.offer_cost * c.contacted, 2) DESC, c.grid_index) AS r
  FROM c CROSS JOIN sc
)
SELECT success_rate, offer_cost, grid_index, threshold,
       CASE WHEN tot.n > 0 THEN contacted / tot.n ELSE 0.0 END AS contacted_share,
       CASE WHEN tot.npos > 0 THEN cc / tot.npos ELSE 0.0 END AS capture_rate,
       net_profit, CASE WHEN tot.n > 0 THEN net_profit * 1000.0 / tot.n ELSE 0.0 END AS profit_per_1000
FROM e CROSS JOIN tot WHERE r = 1 ORDER BY success_rate, offer_cost
"""

SENSITIVITY_PIVOT_SQL = f"""
WITH sens AS ({PROFIT_SENSITIVITY_SQL.replace('ORDER BY success_rate, offer_cost', '')})
SELECT offer_cost,
       max(CASE WHEN success_rate = 0.2 THEN profit_per_1000 END) AS success_20,
       max(CASE WHEN success_rate = 0.3 THEN profit_per_1000 END) AS success_30,
       max(CASE WHEN success_rate = 0.4 THEN profit_per_1000 END) AS success_40
FROM sens GROUP BY offer_cost ORDER BY offer_cost
"""

BUDGET_STRATEGIES_SQL = """
WITH s AS (
  SELECT CASE WHEN split IN ('train', 'val') THEN 'oof' ELSE 'test' END AS scope,
         prob_selected AS p, y_true AS y, 12.0 * MonthlyCharges AS v
  FROM scored_customers WHERE split IN ('train', 'val', 'test')
),
tot AS (SELECT scope, count(*) AS n, sum(y) AS npos,
               quantile_cont(p, 0.7) AS q70, quantile_cont(p, 0.8) AS q80 FROM s GROUP BY scope),
cut AS (SELECT scope, n, npos, 'budget_top30' AS strategy, q70 AS cutoff FROM tot
        UNION ALL SELECT scope, n, npos, 'budget_top20', q80 FROM tot),
c AS (
  SELECT cut.scope, cut.strategy, cut.cutoff, cut.n, cut.npos, count(s.p) AS contacted,
         coalesce(sum(s.y), 0) AS cc, coalesce(sum(s.y * s.v), 0) AS cv
  FROM cut LEFT JOIN s ON s.scope = cut.scope AND s.p >= cut.cutoff GROUP BY ALL
)
SELECT scope, strategy, cutoff, contacted::BIGINT AS contacted,
       CASE WHEN n > 0 THEN contacted / n ELSE 0.0 END AS contact_rate,
       CASE WHEN npos > 0 THEN cc / npos ELSE 0.0 END AS capture_rate,
       CASE WHEN contacted > 0 THEN cc / contacted ELSE 0.0 END AS precision,
       0.3 * cv - 50.0 * contacted AS net_profit,
       CASE WHEN n > 0 THEN (0.3 * cv - 50.0 * contacted) * 1000.0 / n ELSE 0.0 END AS profit_per_1000
FROM c ORDER BY scope, strategy
"""

THRESHOLD_POLICY_SQL = f"""
WITH {_OOF_SELECTED_SQL}, {_GRID_SQL},
q AS (SELECT quantile_cont(p, 0.7) AS q70, quantile_cont(p, 0.8) AS q80 FROM s),
pts AS (
  SELECT 'grid' AS strategy, threshold, grid_index FROM g UNION ALL
  SELECT 'budget_top30', q70, NULL FROM q UNION ALL SELECT 'budget_top20', q80, NULL FROM q UNION ALL
  SELECT 'contact_all', 0.0, NULL UNION ALL SELECT 'contact_none', 1.01, NULL UNION ALL SELECT 'default', 0.5, NULL
),
c AS (
  SELECT pts.strategy, pts.threshold, pts.grid_index, count(s.p) AS contacted, coalesce(sum(s.y), 0) AS cc,
         coalesce(sum(s.y * s.v), 0) AS cv
  FROM pts LEFT JOIN s ON s.p >= pts.threshold GROUP BY ALL
),
e AS (SELECT *, 0.3 * cv - 50.0 * contacted AS net,
             row_number() OVER (PARTITION BY strategy = 'grid' ORDER BY round(0.3 * cv - 50.0 * contacted, 2) DESC, grid_index) AS r
      FROM c),
pick AS (SELECT CASE WHEN strategy = 'grid' THEN 'profit_optimal' ELSE strategy END AS strategy, threshold, contacted, cc, cv, net
         FROM e WHERE strategy <> 'grid' OR r = 1)
SELECT strategy, threshold, contacted::BIGINT AS contacted,
       CASE WHEN tot.n > 0 THEN contacted / tot.n ELSE 0.0 END AS contacted_share,
       cc::BIGINT AS churners_contacted,
       CASE WHEN tot.npos > 0 THEN cc / tot.npos ELSE 0.0 END AS capture_rate,
       50.0 * contacted AS cost, 0.3 * cv AS revenue, net AS net_profit,
       CASE WHEN tot.n > 0 THEN net * 1000.0 / tot.n ELSE 0.0 END AS profit_per_1000
FROM pick CROSS JOIN tot ORDER BY strategy
"""
