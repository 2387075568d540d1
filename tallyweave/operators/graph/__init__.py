"""Property graphs represented as vertex and edge DataFrames, and algorithms over them.

Vertices have a 64-bit `id`; edges have `src` and `dst`. Iterative algorithms run until convergence
and write each iteration to the shared checkpoint directory.
"""

from tallyweave.operators.graph.property_graph import Graph

__all__ = ["Graph"]
