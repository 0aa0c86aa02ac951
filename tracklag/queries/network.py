"""Graph analytics queries on the route network."""

from pyspark.sql import DataFrame, SparkSession

from tracklag.analytics import network
from tracklag.dataset import Dataset


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the route network."""
    return network.find_station_components(Dataset(spark, folder).delays())


def least_delay_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find shortest paths from the busiest station to all others, weighted by added delay."""
    dataset = Dataset(spark, folder)
    source_station = network.find_busiest_station(dataset.table("delay_history"))
    return network.find_least_delay_routes(dataset.delays(), source_station)


def station_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's PageRank from train movements."""
    return network.compute_station_pagerank(Dataset(spark, folder).delays())


def disruption_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group severely delayed station-days into disruptions across adjacent stations and dates."""
    return network.detect_disruptions(Dataset(spark, folder).delays())


def train_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay correlation between trains that share a track segment."""
    return network.compute_shared_track_correlations(Dataset(spark, folder).delays())


def similar_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of trains that serve nearly the same stations, such as return services."""
    return network.find_similar_trains(Dataset(spark, folder).table("delay_history"))


def turnaround_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much arrival delay propagates to the return service's next departure."""
    return network.compute_knock_on_delays(Dataset(spark, folder).delays())
