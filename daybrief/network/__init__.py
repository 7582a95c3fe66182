"""Graph analysis of the messenger: conversations, groups, influence and referrals.

Iterative jobs write each step to the shared checkpoint directory, so a lost executor costs at most
one step of recomputation. Joins on high-degree accounts are salted to mitigate skew.
"""
