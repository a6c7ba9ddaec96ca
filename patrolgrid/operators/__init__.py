"""DataFrame operators. Stateless ones are functions from DataFrame to DataFrame;
ones that learn from a train side are fit/transform pairs whose state can be saved."""
