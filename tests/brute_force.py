"""Brute-force reference implementation of the neighbourhood model, using plain dictionaries."""

from fractions import Fraction
from functools import cache
from math import hypot


def rank_ids(scores):
    """Sort the IDs of ``{id: score}`` by descending score (to nine decimals), then ascending ID."""
    return sorted(scores, key=lambda id: (-round(scores[id], 9), id))


class BruteForceReference:
    def __init__(self, ratings):
        self.overall = sum(ratings.values()) / len(ratings)
        self.movies = {movie for _, movie in ratings}
        self.means, self.devs = {}, {}
        for user in {user for user, _ in ratings}:
            user_ratings = {
                movie: Fraction(r)
                for (rater, movie), r in ratings.items()
                if rater == user
            }
            mean = sum(user_ratings.values()) / len(user_ratings)
            self.means[user] = float(mean)
            self.devs[user] = {
                movie: float(
                    r != mean and (r - mean) / (5 - mean if r > mean else mean - 1)
                )
                for movie, r in user_ratings.items()
            }
        self.neighbours = cache(self._neighbours)

    def cosine(self, user, other):
        user_devs = self.devs.get(user, {})
        other_devs = self.devs.get(other, {})
        dot = sum(dev * other_devs.get(movie, 0.0) for movie, dev in user_devs.items())
        similarity = dot and dot / hypot(*user_devs.values()) / hypot(
            *other_devs.values()
        )
        return similarity if abs(similarity) >= 1e-9 else 0.0

    def jaccard(self, user, other):
        user_movies = self.devs.get(user, {}).keys()
        other_movies = self.devs.get(other, {}).keys()
        return len(user_movies & other_movies) / max(len(user_movies | other_movies), 1)

    def links(self, k, measure="cosine"):
        return [
            (user, other, rank, similarity)
            for user in self.devs
            for rank, (other, similarity) in enumerate(
                self.neighbours(user, k, measure).items(), 1
            )
            if similarity
        ]

    def votes(self, weights, movie):
        return [
            (w, self.devs[v][movie])
            for v, w in weights.items()
            if w and movie in self.devs[v]
        ]

    def predict(self, user, movie, weights):
        votes = self.votes(weights, movie)
        mean = self.means.get(user, self.overall)
        weighted_dev = sum(w * dev for w, dev in votes) / (
            sum(abs(w) for w, _ in votes) or 1
        )
        return mean + weighted_dev * (5 - mean if weighted_dev > 0 else mean - 1)

    def recommendations(self, k, n):
        return self.lists({user: self.neighbours(user, k) for user in self.devs}, n)

    def lists(self, weights_by_user, n):
        rows = []
        for user, weights in weights_by_user.items():
            unrated_movies = self.movies - self.devs.get(user, {}).keys()
            scores = {m: self.predict(user, m, weights) for m in unrated_movies}
            rows += [
                (user, rank, m, scores[m])
                for rank, m in enumerate(rank_ids(scores)[:n], 1)
            ]
        return rows

    def audiences(self, k, size):
        rows = []
        for movie in self.movies:
            support = {
                u: len(self.votes(self.neighbours(u, k), movie)) for u in self.devs
            }
            scores = {
                user: self.predict(user, movie, self.neighbours(user, k))
                for user, rated_movies in self.devs.items()
                if movie not in rated_movies and support[user] > 1
            }
            top_users = enumerate(rank_ids(scores)[:size], 1)
            rows += [
                (movie, rank, user, support[user], scores[user])
                for rank, user in top_users
            ]
        return rows

    def _neighbours(self, user, k, measure="cosine"):
        scores = {v: getattr(self, measure)(user, v) for v in self.devs if v != user}
        return {other: scores[other] for other in rank_ids(scores)[:k]}
