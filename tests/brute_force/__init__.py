"""Brute-force reference implementations that compute each query's expected rows in plain Python.

This package does not use Spark or the library under test. Each query is a method of
`Model` that returns tuples in the query's column order.
"""

from tests.brute_force.matches import Matches
from tests.brute_force.reports import Reports
from tests.brute_force.streams import Streams


class Model(Reports, Streams, Matches):
    pass
