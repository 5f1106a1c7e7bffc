"""Column-level building blocks: tokenizers, line validation, report formats."""

from lexmesh.functions import adjacency, formats, tokens

__all__ = ["adjacency", "formats", "tokens"]
