"""Spark SQL expression builders for operators that run entirely in the JVM."""


def let(body: str, **bindings: str) -> str:
    """Bind each name to its value in `body`, in order, so that each value is evaluated once.

    A value that is only projected in an earlier select may be inlined into a lambda by the
    optimizer, and would then be re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def split_on_whitespace(text: str) -> str:
    """Return SQL that splits `text` on ASCII whitespace and drops empty tokens."""
    return rf"array_remove(split({text}, r'\s'), '')"


def total(array_expr: str, zero: str = "0D") -> str:
    """Return SQL that sums an array, using the type of `zero` for the result."""
    return f"aggregate({array_expr}, {zero}, (so_far, term) -> so_far + term)"


def prefix_sums(array_expr: str) -> str:
    """Return SQL for the prefix sums of an integer array.

    Uses an O(n log n) Hillis-Steele scan, since appending one sum at a time would be quadratic.
    """
    return let(
        """aggregate(
            sequence(0, int(log2(size(terms) + 1))), terms,
            (sums, level) -> transform(
                sums, (own, i) -> own + coalesce(get(sums, i - shiftleft(1, level)), 0)))""",
        terms=array_expr,
    )
