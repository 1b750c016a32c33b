"""Individual pipeline steps, each runnable on its own against the warehouse.

Use them to trace why a deal contributes to a metric: run the steps in order to see where its
edits are transformed or filtered out.
"""
