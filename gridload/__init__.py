"""gridload: passenger load of taxi trips on a map grid, as Spark DataFrame jobs.

The package turns raw trip records (text columns, as they come from the monthly
trip files) into typed trips, places trip ends on a configurable map grid and
sums passengers per cell around any moment.  Every operator takes and returns a
DataFrame built from built-in Spark expressions, so Catalyst sees whole queries
and the same code runs on a laptop or a cluster.

Layout:
    model        grids, actions, requests and schemas
    functions    column expressions: lenient parsing, epoch seconds, cell indices
    sources      readers for trip records, CSV uploads, line tables, live events
    operators    DataFrame transformations (filters, load factors, heat map, ...)
    sinks        result documents and exactly-once table writers
    plans        named end-to-end jobs over a folder of tables
    streaming    Structured Streaming jobs over the live meter feed
"""

from gridload.model import NYC, NYC_WIDE, Action, Grid, Request, DEFAULT_REQUEST

__all__ = ["NYC", "NYC_WIDE", "Action", "Grid", "Request", "DEFAULT_REQUEST"]
