"""Operators that prepare text collections for training language models.

Each module holds one distributed operator; ``jobs`` applies them to whole tables. The
helpers that run inside tasks are sent to the executors with each job, so these need not
have the package installed.
"""

from lakeledger.session import ship_by_value

ship_by_value(__name__)
