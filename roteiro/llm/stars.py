"""Connected components of links between texts, given as whole numbers."""

from roteiro.operators.stars import star_components, star_members

__all__ = ["star_components", "star_members"]
