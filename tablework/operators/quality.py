"""Data-quality rules, quality modes, table tests and cast audits.

A rule is a named boolean Column. Three-valued logic is explicit: a rule on
null input is unknown. Each mode states what it does with unknown.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


class DataQualityError(RuntimeError):
    """Raised by a quality gate; ``failed`` names the rules that failed."""

    def __init__(self, failed: Sequence[str], report: list[dict] | None = None):
        super().__init__("quality rules failed: " + ", ".join(failed))
        self.failed = list(failed)
        self.report = report or []


def rule(name: str, column: str, op: str, value: Any = None) -> Rule:
    """Declarative rule: not_null is_null eq ne gt lt gte lte in not_in regex
    between min_length max_length not_blank. A regex is a partial match."""
    c = F.col(column)
    ops = {
        "not_null": lambda: c.isNotNull(),
        "is_null": lambda: c.isNull(),
        "not_blank": lambda: c.isNotNull() & (F.trim(c) != ""),
        "eq": lambda: c == F.lit(value), "ne": lambda: c != F.lit(value),
        "gt": lambda: c > F.lit(value), "lt": lambda: c < F.lit(value),
        "gte": lambda: c >= F.lit(value), "lte": lambda: c <= F.lit(value),
        "in": lambda: c.isin(list(value)), "not_in": lambda: ~c.isin(list(value)),
        "regex": lambda: c.rlike(value),
        "between": lambda: c.between(F.lit(value[0]), F.lit(value[1])),
        "min_length": lambda: F.char_length(c) >= value,
        "max_length": lambda: F.char_length(c) <= value,
    }
    if op not in ops:
        raise ValueError(f"unknown rule operator {op!r}")
    return name, ops[op]()


def all_true(rules: Sequence[Rule]) -> Column:
    """Logical AND with SQL semantics: false if any false, else null if any unknown."""
    out = rules[0][1]
    for _, c in rules[1:]:
        out = out & c
    return out


def passed(c: Column) -> Column:
    """Unknown counts as not passed."""
    return F.coalesce(c, F.lit(False))


def failed_rule_names(rules: Sequence[Rule], sep: str = ",") -> Column:
    """Names of rules that are not true (unknown included), in rule order."""
    return F.concat_ws(sep, *[F.when(~passed(c), F.lit(n)) for n, c in rules])


def dq_tag(df: DataFrame, rules: Sequence[Rule], passed_col: str = "dq_passed",
           score_col: str = "dq_score") -> DataFrame:
    """Tag mode: pass flag (may be null) and score = 100 x rules true / rules, 1 decimal."""
    true_count = sum((F.when(passed(c), 1).otherwise(0) for _, c in rules), F.lit(0))
    return df.withColumns({
        passed_col: all_true(rules),
        score_col: F.round(true_count * 100.0 / len(rules), 1).cast("double")})


def dq_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop mode: keep rows where every rule is true."""
    return df.filter(passed(all_true(rules)))


def dq_split(df: DataFrame, rules: Sequence[Rule],
             reasons_col: str = "failed_rules") -> dict[str, DataFrame]:
    """Reject mode: pass rows and reject rows (unknown rejects), with the failed rule
    names on each rejected row. The two branches partition the input."""
    ok = passed(all_true(rules))
    return {"pass": df.filter(ok),
            "reject": df.filter(~ok).withColumn(reasons_col, failed_rule_names(rules))}


def dq_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per-rule passed / failed / unknown counts and pass rate, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (_, c) in enumerate(rules):
        aggs += [F.count_if(c).alias(f"p{i}"), F.count_if(~c).alias(f"f{i}"),
                 F.count_if(c.isNull()).alias(f"u{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"p{i}").alias("passed"),
                              F.col(f"f{i}").alias("failed"), F.col(f"u{i}").alias("unknown"))
                     for i, (n, _) in enumerate(rules)])
    return (one.select(F.col("_n"), F.inline(rows))
            .withColumn("pass_rate", F.round(F.try_divide(F.col("passed"), F.col("_n")), 4))
            .select("rule", "passed", "failed", "unknown", "pass_rate"))


def enforce_gate(report: DataFrame, min_pass_rate: float | None = None) -> list[dict]:
    """Fail the run when any rule has failed rows; unknown rows never fail it.

    With ``min_pass_rate`` (0 to 1) a rule fails only if a smaller share of all rows passes it."""
    rows = [r.asDict() for r in report.collect()]
    failed = [r["rule"] for r in rows
              if (r["failed"] > 0 if min_pass_rate is None
                  else r["pass_rate"] is not None and r["pass_rate"] < min_pass_rate)]
    if failed:
        raise DataQualityError(failed, rows)
    return rows


class RowAssertionError(RuntimeError):
    """Raised by ``assert_rows``; ``row`` is the first row that breaks the condition."""

    def __init__(self, code: str, message: str, row: dict):
        super().__init__(f"[{code}] {message}")
        self.code, self.row = code, row


def assert_rows(df: DataFrame, condition: Column, code: str, message: str,
                order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``df`` if ``condition`` is true on every row, else stop the run.

    The error reads ``[code] message``, with every ``{column}`` in the message filled from a row
    that breaks the condition (the first by ``order_by``). Unknown counts as broken."""
    bad = df.where(~passed(condition))
    found = (bad.orderBy(*order_by) if order_by else bad).limit(1).collect()
    if found:
        row = found[0].asDict()
        raise RowAssertionError(code, message.format_map(row), row)
    return df


def drift_percent(rows: Column, prior: Column) -> Column:
    """How far a row count lies from the one before, in percent of it; null without one."""
    return F.try_divide(F.abs(rows - prior) * 100.0, prior)


def validate(df: DataFrame, conditions: Mapping[str, Column], flag: str = "is_valid") -> DataFrame:
    """``is_valid`` = every condition true, else false (never null)."""
    return df.withColumn(flag, passed(all_true(list(conditions.items()))))


# -- table tests ---------------------------------------------------------------

def run_table_tests(df: DataFrame, tests: Sequence[Mapping[str, Any]],
                    refs: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run declared table tests; one result row per test.

    Test types: not_null(columns), accepted_values(column, values),
    unique(columns), relationships(column, to, to_column), freshness(column,
    max_age_minutes, now), row_count_anomaly(min, max, and prior with
    max_drift_pct, the largest change against that earlier count). Row-level tests share
    one aggregate pass; unique and relationships need one grouped or anti-join
    pass each. Result: test_id, test_type, severity, violations, ok.
    """
    row_aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, t in enumerate(tests):
        kind = t["type"]
        if kind == "not_null":
            any_null = None
            for c in t["columns"]:
                x = F.col(c).isNull()
                any_null = x if any_null is None else any_null | x
            row_aggs.append(F.count_if(any_null).alias(f"v{i}"))
        elif kind == "accepted_values":
            c = F.col(t["column"])
            row_aggs.append(F.count_if(c.isNotNull() & ~c.isin(list(t["values"]))).alias(f"v{i}"))
        elif kind == "freshness":
            row_aggs.append(F.max(t["column"]).alias(f"m{i}"))

    def result(t: Mapping[str, Any], violations: Column) -> list[Column]:
        return [F.lit(t["id"]).alias("test_id"), F.lit(t["type"]).alias("test_type"),
                F.lit(t.get("severity", "fail")).alias("severity"),
                violations.cast("long").alias("violations")]

    one_pass, parts = [], []
    for i, t in enumerate(tests):
        kind = t["type"]
        if kind in ("not_null", "accepted_values"):
            one_pass.append(result(t, F.col(f"v{i}")))
        elif kind == "freshness":
            now = F.lit(t["now"]).cast("timestamp_ntz")
            age = F.timestamp_diff("MINUTE", F.col(f"m{i}"), now)
            one_pass.append(result(t, F.when(age > max(t["max_age_minutes"], 0), 1).otherwise(0)))
        elif kind == "row_count_anomaly":
            low, high = t.get("min"), t.get("max")
            bad = F.lit(0)
            if low is not None:
                bad = bad + F.when(F.col("_rows") < low, 1).otherwise(0)
            if high is not None:
                bad = bad + F.when(F.col("_rows") > high, 1).otherwise(0)
            if t.get("prior") is not None:
                drift = drift_percent(F.col("_rows"), F.lit(t["prior"]))
                bad = bad + F.when(drift > t.get("max_drift_pct", 25), 1).otherwise(0)
            one_pass.append(result(t, bad))
        elif kind == "unique":
            repeats = df.groupBy(*t["columns"]).count().filter("count > 1")
            parts.append(repeats.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n"))
                         .select(result(t, F.col("n"))))
        elif kind == "relationships":
            col = t["column"]
            keys = (refs or {})[t["to"]].select(F.col(t["to_column"]).alias("_k")).distinct()
            lost = df.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")
            parts.append(lost.agg(F.count(F.lit(1)).alias("n")).select(result(t, F.col("n"))))
        else:
            raise ValueError(f"unknown table test {kind!r}")
    if one_pass:
        parts.append(df.agg(*row_aggs).select(F.inline(F.array(*(F.struct(*r) for r in one_pass)))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("violations") == 0)


# -- cast audit and type detection -------------------------------------------------

DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?$"
BOOLEAN_TEXTS = ["true", "false", "t", "f", "yes", "no", "y", "n", "1", "0"]


def valid_iso_date(text: Column) -> Column:
    """First 10 characters a real calendar date YYYY-MM-DD, rest empty or starting with T/space."""
    head = F.substring(text, 1, 10)
    mark = F.substring(text, 11, 1)
    shape = head.rlike(r"^\d{4}-\d{2}-\d{2}$")
    real = F.try_to_date(head, "yyyy-MM-dd").isNotNull() & (
        F.date_format(F.try_to_date(head, "yyyy-MM-dd"), "yyyy-MM-dd") == head)
    tail_ok = mark.isin("", "T", " ")
    return shape & real & tail_ok


def cast_audit(df: DataFrame, targets: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (column, target type): non-null values, values that fail the cast, and
    values that would lose information, from one aggregate pass. Values are
    trimmed first. Supported targets: date, decimal(p,s), boolean, int, bigint, double."""
    aggs, meta = [], []
    for i, (col, target) in enumerate(targets):
        v = F.trim(F.col(col))
        nn = F.col(col).isNotNull()
        lossy = F.lit(False)
        if target == "date":
            ok = valid_iso_date(v)
        elif target.startswith("decimal"):
            scale = int(target.split(",")[1].rstrip(")"))
            ok = v.rlike(DECIMAL_TEXT)
            frac = F.regexp_extract(v, r"\.(\d*)$", 1)
            lossy = ok & (F.length(frac) > scale)
        elif target == "boolean":
            ok = F.lower(v).isin(BOOLEAN_TEXTS)
        elif target in ("int", "bigint"):
            ok = v.try_cast(target).isNotNull()
        elif target == "double":
            ok = v.try_cast("double").isNotNull()
        else:
            raise ValueError(f"unsupported audit target {target}")
        aggs += [F.count_if(nn).alias(f"n{i}"), F.count_if(nn & ~ok).alias(f"f{i}"),
                 F.count_if(nn & lossy).alias(f"l{i}")]
        meta.append((col, target))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target_type"),
                              F.col(f"n{i}").alias("non_null"), F.col(f"f{i}").alias("failed"),
                              F.col(f"l{i}").alias("lossy"))
                     for i, (c, t) in enumerate(meta)])
    return (one.select(F.inline(rows))
            .withColumn("fail_pct", F.when(F.col("non_null") > 0, F.round(
                F.col("failed") * 100.0 / F.col("non_null"), 2)).cast("double")))


# Date layouts recognised by type detection: (label, regex, Spark pattern).
DATE_FORMATS = [
    ("YYYY-MM-DD", r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ("YYYY/MM/DD", r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
    ("MM/DD/YYYY", r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    ("DD/MM/YYYY", r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    ("DD-MM-YYYY", r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    ("DD.MM.YYYY", r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
    ("YYYYMMDD", r"^\d{8}$", "yyyyMMdd"),
    ("YYYY-MM-DDTHH:MM:SS", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    ("YYYY-MM-DDTHH:MM:SSZ", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$", None),
    ("YYYY-MM-DD HH:MM:SS", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    ("MM/DD/YYYY HH:MM", r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "MM/dd/yyyy HH:mm"),
    ("DD MON YYYY", r"^\d{2} [A-Za-z]{3} \d{4}$", "dd MMM yyyy"),
    ("MON DD, YYYY", r"^[A-Za-z]{3} \d{2}, \d{4}$", "MMM dd, yyyy"),
]


def detect_types(df: DataFrame, columns: Sequence[str] | None = None,
                 threshold: float = 0.8) -> DataFrame:
    """Dominant type and date layout of text columns from one aggregate over all rows.

    Each non-blank value falls in the first class it fits: boolean (true, false,
    yes, no, 1, 0), integer, float (a number with a point or exponent), else
    string. A date layout wins when at least ``threshold`` of the non-blank values
    match it and parse to a real date (all rows are counted, so the answer does
    not depend on which rows come first). Otherwise the most common class wins,
    integers and floats counting together as float when both occur.
    """
    cols = list(columns or [f.name for f in df.schema.fields
                            if f.dataType.simpleString() == "string"])
    aggs = []
    for i, c in enumerate(cols):
        v = F.trim(F.col(c))
        present = v.isNotNull() & (v != "")
        is_bool = F.lower(v).isin("true", "false", "yes", "no", "1", "0")
        is_int = ~is_bool & v.rlike(r"^[+-]?\d+$")
        is_float = ~is_bool & ~is_int & v.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$") & \
            (v.contains(".") | F.lower(v).contains("e"))
        aggs += [F.count_if(present).alias(f"n{i}"), F.count_if(present & is_bool).alias(f"b{i}"),
                 F.count_if(present & is_int).alias(f"i{i}"), F.count_if(present & is_float).alias(f"d{i}")]
        for j, (_, rx, pat) in enumerate(DATE_FORMATS):
            parsed = (F.try_to_timestamp(v, F.lit(pat)) if pat else v.try_cast("timestamp"))
            aggs.append(F.count_if(present & v.rlike(rx) & parsed.isNotNull()).alias(f"t{i}_{j}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        n, b, it, fl = (F.col(f"{x}{i}") for x in ("n", "b", "i", "d"))
        fmt_counts = [F.struct(F.col(f"t{i}_{j}").alias("k"), F.lit(-j).alias("o"),
                               F.lit(lbl).alias("fmt"))
                      for j, (lbl, _, _) in enumerate(DATE_FORMATS)]
        best = F.array_max(F.array(*fmt_counts))
        numeric = F.when((it > 0) & (fl > 0), it + fl).otherwise(F.greatest(it, fl))
        numeric_name = F.when((it > 0) & (fl > 0), "float").when(it >= fl, "integer").otherwise("float")
        strings = n - b - it - fl
        dated = F.try_divide(best["k"], n) >= threshold
        dominant = (F.when(n == 0, "string")
                    .when(dated, F.when(best["fmt"].contains("HH"), "timestamp").otherwise("date"))
                    .when((b >= numeric) & (b >= strings), "boolean")
                    .when(numeric >= strings, numeric_name)
                    .otherwise("string"))
        winner = (F.when(n == 0, F.lit(0)).when(dated, best["k"])
                  .otherwise(F.greatest(b, numeric, strings)))
        rows.append(F.struct(
            F.lit(c).alias("column_name"), n.cast("long").alias("non_blank"),
            dominant.alias("detected_type"),
            F.when(best["k"] > 0, best["fmt"]).alias("date_format"),
            F.round(F.try_divide(winner, n), 4).alias("confidence")))
    return one.select(F.inline(F.array(*rows)))
