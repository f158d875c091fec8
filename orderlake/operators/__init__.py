"""DataFrame-to-DataFrame operators over order rows.

Every operator takes a DataFrame with the order columns it needs and returns a
DataFrame; nothing is collected.  Grouped reports aggregate partially before
their shuffle, and top-k reports plan as a bounded ``TakeOrderedAndProject``.
"""
