"""Skew-aware join strategies for :class:`assayline.operators.comparison.Comparison`.

``sides`` projects both tables to join keys and comparable values. ``key_load`` measures key skew and
chooses a strategy for each key:

* An ordinary key goes through a single equi-join.
* A hot key has very many rows on one side and few on the other. It uses the same join, with salting.
* A many-to-many skewed key (``crowded``) has many rows on both sides and too many pairs to materialize.
  ``crowded_keys`` derives its pair counts from value counts, using ``cell_views`` and ``close_pairs``.

All three strategies give the same results. ``samples`` selects the mismatched records that a run stores.
"""
