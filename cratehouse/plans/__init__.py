"""The batch jobs, by area.

A job is a function of a session and a ``source``: a plain export or a store, as described in
``cratehouse.sources.store``. It returns a DataFrame. A job that writes takes the location to write
to, and uses scratch space in the cluster's shared folder if it is given none.
"""
