"""Distribution functions that Spark SQL lacks."""


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return SQL for the chi-square survival function at ``statistic``, with integer degrees of freedom ``dof``.

    Computed as one minus the power series of the regularised lower incomplete gamma function, with terms in
    log space. The absolute error is about 1e-13; values in the extreme tail return 0.
    """
    x, a = f"({statistic} / 2D)", f"(({dof}) / 2D)"
    log_gamma = (
        f"aggregate(sequence(0, int((({dof}) - 1) DIV 2)), if(({dof}) % 2 = 1, ln(pi()) / 2, 0D),"
        f" (total, i) -> total + ln({a} - i))"
    )
    series = (
        f"aggregate(sequence(1, int(150 + 25 * sqrt({a}))),"
        f" named_struct('total', 0D, 'log_term', {a} * ln({x}) - {x} - {log_gamma}),"
        f" (s, n) -> named_struct('total', s.total + exp(s.log_term), 'log_term', s.log_term + ln({x} / ({a} + n))),"
        " s -> s.total)"
    )
    return (
        f"CASE WHEN {x} <= 0 THEN 1D WHEN {x} > {a} + 10 * sqrt({a}) + 30 THEN 0D"
        f" WHEN {x} > 0 THEN greatest(0D, 1 - {series}) END"
    )
