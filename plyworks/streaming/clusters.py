"""Streaming jobs that monitor and update a saved clustering model as moves arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.clustering.features import MOVE_FEATURES, complete_moves
from plyworks.clustering.kmeans import cluster_totals
from plyworks.clustering.model import ClusterModel
from plyworks.sources import schemas
from plyworks.sources.commits import CommitLog
from plyworks.sources.tables import literal_table
from plyworks.streaming.jobs import StreamJob


class ClusterDrift(StreamJob):
    """Label incoming moves with a fixed model and track per-cluster drift metrics."""

    feed_schema = schemas.MOVES

    _LABELLED = """
        game_id string, move_number int, color string, white_elo int, eval float, thinking_s int,
        cluster_no long, distance double, out_of_bounds boolean
    """
    _FIGURES = "cluster_no long, moves long, out_of_bounds long, distances double, farthest double"

    def __init__(self, spark: SparkSession, output_dir: str, model: ClusterModel):
        super().__init__(spark, output_dir)
        self._model = model
        self._moves = CommitLog(spark, f"{output_dir}/moves", self._LABELLED)
        self._figures = CommitLog(spark, f"{output_dir}/figures", self._FIGURES)

    def read(self) -> DataFrame:
        return self._figures.read_latest().select(
            "cluster_no",
            "moves",
            "out_of_bounds",
            (F.col("distances") / F.col("moves")).alias("mean_distance"),
            F.col("farthest").alias("max_distance"),
        )

    def labelled_moves(self) -> DataFrame:
        """Return all moves labelled so far."""
        return self._moves.read_all()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        labelled_df = self._model.label(complete_moves(stream_df))
        labelled_df = labelled_df.withColumn(
            "out_of_bounds", self._model.scaling.out_of_bounds()
        )
        return labelled_df.select(self._moves.columns).writeStream.foreachBatch(
            self._store
        )

    def _store(self, labelled_df: DataFrame, batch_id: int) -> None:
        if not self._moves.has(batch_id):
            self._moves.write(labelled_df, batch_id)
        if self._figures.has(batch_id):
            return
        batch_metrics_df = self._moves.read(batch_id).select(
            "cluster_no",
            F.lit(1).alias("moves"),
            F.col("out_of_bounds").cast("long"),
            F.col("distance").alias("distances"),
            F.col("distance").alias("farthest"),
        )
        metrics_df = (
            self._figures.read(batch_id - 1)
            .unionByName(batch_metrics_df)
            .groupBy("cluster_no")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("moves", "out_of_bounds", "distances")
                ),
                F.max("farthest").alias("farthest"),
            )
        )
        self._figures.write(metrics_df, batch_id)


class CentreUpdates(StreamJob):
    """Update a model's centres from incoming moves using streaming k-means with exponential decay.

    Each centre is the weighted mean of its initial position and the moves assigned to it. Every
    non-empty batch multiplies the previous weights by `decay`: 1 keeps all history, and 0 keeps
    only the latest batch. Feature scaling is fixed, so cluster numbers keep their meaning.
    """

    feed_schema = schemas.MOVES

    _STATE = f"{schemas.CENTRES}, weight double, moves long"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: ClusterModel,
        decay: float = 0.8,
        initial_weight: float = 100.0,
    ):
        super().__init__(spark, output_dir)
        self._start = model
        self._decay = decay
        self._starting_weight = initial_weight
        self._states = CommitLog(spark, f"{output_dir}/centres", self._STATE)

    def read(self) -> DataFrame:
        """Return each cluster's centre, decayed `weight`, cumulative `moves` count and `drift`."""
        drifts = (
            F.when(
                F.col("cluster_no") == cluster_no,
                F.sqrt(self._start.squared_distance(centre)),
            )
            for cluster_no, centre in self._start.centres.items()
        )
        return self._state(self._states.next_number() - 1).withColumn(
            "drift", F.coalesce(*drifts)
        )

    def current_model(self) -> ClusterModel:
        """Return the model as of the last committed batch, ready to label moves or be saved."""
        return self._model_of(self.read().collect())

    def _state(self, batch_id: int) -> DataFrame:
        if batch_id >= 0:
            return self._states.read(batch_id)
        rows = [
            (n, *centre, self._starting_weight, 0)
            for n, centre in self._start.centres.items()
        ]
        return literal_table(self.spark, rows, self._STATE)

    def _model_of(self, state_rows: list) -> ClusterModel:
        columns = self._start.scaling.columns
        centres = {
            row["cluster_no"]: tuple(row[name] for name in columns)
            for row in state_rows
        }
        return replace(self._start, centres=centres)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            complete_moves(stream_df)
            .select(*MOVE_FEATURES)
            .writeStream.foreachBatch(self._update)
        )

    def _update(self, moves_df: DataFrame, batch_id: int) -> None:
        if self._states.has(batch_id):
            return
        state_rows = self._state(batch_id - 1).collect()
        model = self._model_of(state_rows)
        totals = cluster_totals(moves_df, model).collect()
        batch_stats = {row["cluster_no"]: (row["size"], row["mean"]) for row in totals}

        new_rows = []
        for row in state_rows:
            centre = model.centres[row["cluster_no"]]
            size, mean = batch_stats.get(row["cluster_no"], (0, centre))
            weight = row["weight"] * (self._decay if batch_stats else 1) + size
            alpha = size / weight if size else 0.0
            new_centre = (
                old + alpha * (new - old) for old, new in zip(centre, mean, strict=True)
            )
            new_rows.append(
                (row["cluster_no"], *new_centre, weight, row["moves"] + size)
            )
        self._states.write(
            literal_table(self.spark, new_rows, self._STATE).coalesce(1), batch_id
        )
