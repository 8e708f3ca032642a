"""Query plans of the store: cleansing, marts, analytics, quality and models.

Every function takes a :class:`~shelfwise.plans.lake.Lake` (tables and the
``as_of`` date) plus its own parameters and returns a lazy ``DataFrame``.
"""
