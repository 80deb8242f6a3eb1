"""Column expressions shared by all jobs."""

from roteiro.functions import parse, text
from roteiro.functions.text import title_case

__all__ = ["parse", "text", "title_case"]
