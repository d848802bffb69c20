"""Forum analytics on Spark DataFrames.

The forum holds users, questions, threaded replies, follows and likes. The
package offers lookups and filters, navigation between entities, counts,
karma and rankings, reply-thread analysis, user graphs, approximate
summaries, integrity checks, batch loading with id assignment, save-log
application and streaming maintenance of the same results. Every operation is
a DataFrame plan that runs on Spark for one key, many keys or a whole table.
"""
