"""Algorithms on the directed k-nearest-neighbour graph of games.

Each iteration is a distributed join whose result is materialized to shared storage. No part of the
graph is ever collected to a single machine.
"""
