"""Graph algorithms implemented as iterative joins over a DataFrame of edges from ``src`` to ``dst``.

Adjacency lists are never collected, so a hub costs no more than its edges. State is checkpointed to scratch storage
every few iterations, which keeps query plans short and limits recomputation after an executor is lost.
"""
