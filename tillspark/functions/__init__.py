"""Column expressions and distributed helpers shared by the operators."""

from tillspark.functions.columns import *
