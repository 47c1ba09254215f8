"""DuckDB SQL fragments shared by the reference queries that define the expected results.

They use the textbook form of each calculation rather than the one the Spark jobs use, so the two
implementations serve as independent checks on each other.
"""

_SIMPSON_STEPS = 4000


def integral(integrand: str, start: str, end: str) -> str:
    """Build SQL to integrate by Simpson's rule; ``integrand`` refers to its variable as ``{x}``."""
    step = f"(({end}) - ({start})) / {_SIMPSON_STEPS}"
    value = integrand.format(x=f"(({start}) + i * {step})")
    weight = (
        f"CASE WHEN i IN (0, {_SIMPSON_STEPS}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    )
    terms = f"list_transform(range({_SIMPSON_STEPS + 1}), lambda i: {weight} * {value})"
    return f"(list_sum({terms}) * {step} / 3)"


def normal_tail(z: str) -> str:
    """Build SQL for the upper-tail probability of the standard normal distribution."""
    tail_prob = integral(
        "exp(-pow({x}, 2) / 2) / sqrt(2 * pi())", f"abs({z})", f"abs({z}) + 9"
    )
    return f"abs((({z}) < 0)::INT - {tail_prob})"


def f_tail(f: str, df1: str, df2: str) -> str:
    """Build SQL for the F distribution's upper tail, using the trigonometric beta integral."""
    scale = f"2 * exp(lgamma(({df1} + {df2}) / 2) - lgamma(({df1}) / 2) - lgamma(({df2}) / 2))"
    density = f"pow(sin({{x}}), {df1} - 1) * pow(cos({{x}}), {df2} - 1)"
    return f"(1 - {scale} * {integral(density, '0', f'atan(sqrt(({df1}) * ({f}) / ({df2})))')})"


def t_two_sided(t: str, df: str) -> str:
    """Build SQL for the two-sided p-value of a t statistic."""
    return f_tail(f"pow({t}, 2)", "1", df)


def strict_date(text: str) -> str:
    """Build SQL to parse a date in strict YYYY-MM-DD format; invalid values become null."""
    is_well_formed = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} > '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS DATE) END"


def strict_number(text: str) -> str:
    """Build SQL to parse a finite decimal number; invalid values become null."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"try_cast(trim({text}) AS DOUBLE)"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND isfinite({number})"
    return f"CASE WHEN {is_valid} THEN {number} END"


def nan_to_null(number: str) -> str:
    """Build SQL to replace NaN with null. Compares as text because Parquet statistics omit NaN."""
    return f"if({number}::VARCHAR LIKE '%nan', NULL, {number})"


def percentile_columns(value: str, *percentiles: int) -> str:
    """Build SQL for percentile aggregates named ``p25``, ``p50`` and so on."""
    return ", ".join(
        f"quantile_cont({value}, {n / 100}::DOUBLE) AS p{n}" for n in percentiles
    )


def summary_columns(value: str, *percentiles: int) -> str:
    """Build SQL for the count, mean, standard deviation, minimum, percentiles and maximum."""
    return f"""count({value}) AS n_values, avg({value}) AS mean, stddev_samp({value}) AS std,
        min({value}) AS minimum, {percentile_columns(value, *percentiles)}, max({value}) AS maximum"""


def rank_sums(observations: str) -> str:
    """Build SQL for Mann-Whitney ``u``, its mean-centered value ``d`` and standard deviation ``s``.

    ``observations`` must have a ``test`` key, a value ``x`` and the flag ``is_a``.
    """
    return f"""(
        SELECT test, count(*) FILTER (is_a) AS n_a, count(*) FILTER (NOT is_a) AS n_b,
            coalesce(sum(mid_rank) FILTER (is_a), 0) - n_a * (n_a + 1) / 2 AS u,
            u - n_a * n_b / 2 AS d,
            CASE WHEN n_a * n_b > 0 AND min(x) < max(x) THEN sqrt(n_a * n_b / 12 * (
                count(*) + 1 - sum(ties * ties - 1) / count(*) / (count(*) - 1))) END AS s
        FROM (
            SELECT *, count(*) OVER (PARTITION BY test, x) AS ties,
                rank() OVER (PARTITION BY test ORDER BY x) + (ties - 1) / 2 AS mid_rank
            FROM {observations} WHERE x IS NOT NULL)
        GROUP BY test)"""


def row_loss(stages: dict[str, str]) -> str:
    """Build SQL for the row loss report over named relations, rounding percentages half to even."""
    counts = " UNION ALL ".join(
        f"SELECT {stage_no} AS stage_no, '{name}' AS stage, count(*) AS n_rows FROM {relation}"
        for stage_no, (name, relation) in enumerate(stages.items())
    )
    return f"""
        SELECT *, coalesce(lag(n_rows) OVER steps - n_rows, 0) AS n_removed,
            round_even(10000 * (first(n_rows) OVER steps - n_rows)
                / nullif(first(n_rows) OVER steps, 0), 0) / 100 AS lost_pct
        FROM ({counts}) WINDOW steps AS (ORDER BY stage_no)"""
