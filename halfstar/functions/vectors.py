"""SQL for short arrays of doubles. Terms are unrolled because higher-order functions do not support codegen."""


def dot_sql(x: str, y: str, n_dims: int) -> str:
    return f"({' + '.join(f'{x}[{i}] * {y}[{i}]' for i in range(n_dims))})"


def vector_sum_sql(vector: str, n_dims: int) -> str:
    """Return a SQL aggregate that sums vectors element-wise."""
    return f"array({', '.join(f'sum({vector}[{i}])' for i in range(n_dims))})"
