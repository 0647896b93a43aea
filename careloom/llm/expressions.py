"""SQL expression helpers for use inside lambda functions, where a value can't be reused through another `select`."""


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def interleave(gaps: str, items: str) -> str:
    """Build an expression that concatenates alternating elements of `gaps` and `items`, starting with a gap."""
    return f"array_join(zip_with({gaps}, {items}, (gap, item) -> concat_ws('', gap, item)), '')"
