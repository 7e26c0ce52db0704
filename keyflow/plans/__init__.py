"""Ready-made jobs over a folder of topic logs and stored tables.

Each function takes a Spark session and the folder holding the Parquet
inputs (``visit_messages``, ``stock_messages``, ``visit_state``,
``stock_state``, ``rack_state``, ``erase_requests``) and returns a
DataFrame.  Jobs that change a table write the new table to a fresh folder
under the session's shared work folder and return it as written.
"""
