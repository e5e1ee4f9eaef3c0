"""Quote and escape identifiers and literals for Spark SQL."""


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
