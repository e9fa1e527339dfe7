"""Graph algorithms for analyzing relationships between topics.

Most operate on *members*: distinct (``basket``, ``topic``) rows, where a basket is a group
or an RSVP. The weight of the edge between two topics is the number of baskets that contain both.
"""
