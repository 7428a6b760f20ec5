"""Column expressions that run entirely in the JVM and are independent of the session time zone.

Arguments typed ``Expr`` accept a ``Column`` or a SQL expression string such as ``"price * 2"``.
"""
