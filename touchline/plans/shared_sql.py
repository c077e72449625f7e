"""Shared helpers for the reference SQL queries used to verify job results.

The queries use the DuckDB dialect and read views named after the stored tables. They are written for clarity and share
no code with the operators, so they provide an independent check. No job runs them.
"""


def rounded(expr: str, decimals: int) -> str:
    """Round half away from zero, using the double's shortest decimal representation."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {decimals})::DOUBLE"


def round_half_even(expr: str, decimals: int) -> str:
    """Scale by ``10 ** decimals``, round to the nearest integer with ties to even, and scale back."""
    scaled = f"(({expr}) * 1e{decimals})"
    return f"(if(abs({scaled} % 1) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 1e{decimals})"


def known(expr: str) -> str:
    """Replace NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def age(expr: str) -> str:
    """Parse the leading digits of an age string as an integer."""
    return f"TRY_CAST(regexp_extract({expr}, '^ *([0-9]+)', 1) AS INTEGER)"


def position(expr: str) -> str:
    """Extract the first listed position, defaulting to ``MF`` if it is missing or unrecognised."""
    primary_position = f"trim(split_part({expr}, ',', 1), ' ')"
    return f"if({primary_position} IN ('GK', 'DF', 'FW'), {primary_position}, 'MF')"


def folded(expr: str) -> str:
    """Lowercase a name and strip accents. The no-break space is the only Unicode compatibility character handled."""
    return f"lower(translate(strip_accents({expr}), 'ıİłŁđĐ' || chr(160), 'iIlLdD '))"


def slug(expr: str) -> str:
    """Convert a name to a lowercase, hyphen-separated slug of ASCII letters and digits."""
    return f"trim(regexp_replace(lower(strip_accents({expr})), '[^a-z0-9]+', '-', 'g'), '-')"


def override_tables(query: str, **tables: str) -> str:
    """Wrap ``query`` in CTEs that shadow the named tables with the results of the given queries."""
    override_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({sql})" for name, sql in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in tables)
    return f"WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({query}))"
