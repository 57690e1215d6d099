"""Schemas of the `data` payload for each response kind, using the API's field names.

IDs and most timestamps are strings because the API returns them quoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


DIFFICULTY_COUNTS_SCHEMA = _struct_array(difficulty=TEXT, count=INT)
SUBMISSION_COUNTS_SCHEMA = _struct_array(difficulty=TEXT, count=INT, submissions=INT)
SUBMISSIONS_SCHEMA = _struct_array(
    title=TEXT, titleSlug=TEXT, timestamp=TEXT, statusDisplay=TEXT, lang=TEXT
)
TAG_COUNTS_SCHEMA = _struct_array(tagName=TEXT, tagSlug=TEXT, problemsSolved=INT)
BADGE_SCHEMA = _struct(id=TEXT, displayName=TEXT, icon=TEXT, creationDate=TEXT)

ACCOUNT_SCHEMA = _struct(
    username=TEXT,
    githubUrl=TEXT,
    twitterUrl=TEXT,
    linkedinUrl=TEXT,
    contributions=_struct(points=INT, questionCount=INT, testcaseCount=INT),
    profile=_struct(
        realName=TEXT,
        userAvatar=TEXT,
        birthday=TEXT,
        ranking=INT,
        reputation=INT,
        websites=ArrayType(TEXT),
        countryName=TEXT,
        company=TEXT,
        school=TEXT,
        skillTags=ArrayType(TEXT),
        aboutMe=TEXT,
        starRating=DOUBLE,
    ),
    badges=ArrayType(BADGE_SCHEMA),
    activeBadge=BADGE_SCHEMA,
    upcomingBadges=_struct_array(name=TEXT, icon=TEXT),
    submissionCalendar=TEXT,
    submitStats=_struct(
        totalSubmissionNum=SUBMISSION_COUNTS_SCHEMA,
        acSubmissionNum=SUBMISSION_COUNTS_SCHEMA,
    ),
)

CONTEST_STANDING_SCHEMA = _struct(
    attendedContestsCount=INT,
    rating=DOUBLE,
    globalRanking=INT,
    totalParticipants=INT,
    topPercentage=DOUBLE,
    badge=_struct(name=TEXT),
)

CONTEST_HISTORY_SCHEMA = _struct_array(
    attended=FLAG,
    rating=DOUBLE,
    ranking=INT,
    trendDirection=TEXT,
    problemsSolved=INT,
    totalProblems=INT,
    finishTimeInSeconds=INT,
    contest=_struct(title=TEXT, startTime=TEXT),
)

YEAR_CALENDAR_SCHEMA = _struct(
    activeYears=ArrayType(INT),
    streak=INT,
    totalActiveDays=INT,
    dccBadges=_struct_array(timestamp=TEXT, badge=_struct(name=TEXT, icon=TEXT)),
    submissionCalendar=TEXT,
)

PROGRESS_SCHEMA = _struct(
    numAcceptedQuestions=DIFFICULTY_COUNTS_SCHEMA,
    numFailedQuestions=DIFFICULTY_COUNTS_SCHEMA,
    numUntouchedQuestions=DIFFICULTY_COUNTS_SCHEMA,
    userSessionBeatsPercentage=_struct_array(difficulty=TEXT, percentage=DOUBLE),
)

QUESTION_SCHEMA = _struct(
    questionId=TEXT,
    questionFrontendId=TEXT,
    boundTopicId=LONG,
    title=TEXT,
    titleSlug=TEXT,
    content=TEXT,
    translatedTitle=TEXT,
    translatedContent=TEXT,
    isPaidOnly=FLAG,
    difficulty=TEXT,
    likes=INT,
    dislikes=INT,
    isLiked=FLAG,
    similarQuestions=TEXT,
    exampleTestcases=TEXT,
    contributors=_struct_array(username=TEXT, profileUrl=TEXT, avatarUrl=TEXT),
    topicTags=_struct_array(name=TEXT, slug=TEXT, translatedName=TEXT),
    companyTagStats=TEXT,
    codeSnippets=_struct_array(lang=TEXT, langSlug=TEXT, code=TEXT),
    stats=TEXT,
    hints=ArrayType(TEXT),
    solution=_struct(
        id=TEXT,
        canSeeDetail=FLAG,
        paidOnly=FLAG,
        hasVideoSolution=FLAG,
        paidOnlyVideo=FLAG,
    ),
    status=TEXT,
    sampleTestCase=TEXT,
    metaData=TEXT,
    judgerAvailable=FLAG,
    judgeType=TEXT,
    mysqlSchemas=ArrayType(TEXT),
    enableRunCode=FLAG,
    enableTestMode=FLAG,
    enableDebugger=FLAG,
    envInfo=TEXT,
    libraryUrl=TEXT,
    adminUrl=TEXT,
    challengeQuestion=_struct(
        id=TEXT, date=TEXT, incompleteChallengeCount=INT, streakCount=INT, type=TEXT
    ),
    note=TEXT,
)

LISTED_QUESTIONS_SCHEMA = _struct_array(
    acRate=DOUBLE,
    difficulty=TEXT,
    freqBar=DOUBLE,
    questionFrontendId=TEXT,
    isFavor=FLAG,
    isPaidOnly=FLAG,
    status=TEXT,
    title=TEXT,
    titleSlug=TEXT,
    topicTags=_struct_array(name=TEXT, id=TEXT, slug=TEXT),
    hasSolution=FLAG,
    hasVideoSolution=FLAG,
)

POST_SCHEMA = _struct(
    id=LONG,
    voteCount=INT,
    voteStatus=INT,
    content=TEXT,
    contentPreview=TEXT,
    creationDate=LONG,
    updationDate=LONG,
    status=TEXT,
    isHidden=FLAG,
    coinRewards=_struct_array(id=TEXT, score=INT, description=TEXT, date=TEXT),
    author=_struct(
        username=TEXT,
        isActive=FLAG,
        isDiscussAdmin=FLAG,
        isDiscussStaff=FLAG,
        nameColor=TEXT,
        activeBadge=_struct(displayName=TEXT, icon=TEXT),
        profile=_struct(userAvatar=TEXT, reputation=INT),
    ),
    authorIsModerator=FLAG,
    isOwnPost=FLAG,
)

TOPIC_SCHEMA = _struct(
    id=LONG,
    title=TEXT,
    viewCount=LONG,
    commentCount=INT,
    topLevelCommentCount=INT,
    subscribed=FLAG,
    pinned=FLAG,
    tags=ArrayType(TEXT),
    solutionTags=_struct_array(name=TEXT, slug=TEXT),
    hideFromTrending=FLAG,
    post=POST_SCHEMA,
)

SOLUTION_SCHEMA = _struct(
    id=TEXT,
    title=TEXT,
    content=TEXT,
    contentTypeId=TEXT,
    paidOnly=FLAG,
    hasVideoSolution=FLAG,
    paidOnlyVideo=FLAG,
    canSeeDetail=FLAG,
    rating=_struct(count=INT, average=TEXT, userRating=_struct(score=INT)),
    topic=TOPIC_SCHEMA,
)

COMMENTS_SCHEMA = _struct_array(
    id=LONG,
    pinned=FLAG,
    pinnedBy=_struct(username=TEXT),
    post=POST_SCHEMA,
    numChildren=INT,
)

PAYLOAD_SCHEMAS = {
    "profile": _struct(
        allQuestionsCount=DIFFICULTY_COUNTS_SCHEMA,
        matchedUser=ACCOUNT_SCHEMA,
        recentSubmissionList=SUBMISSIONS_SCHEMA,
    ),
    "languages": _struct(
        matchedUser=_struct(
            languageProblemCount=_struct_array(languageName=TEXT, problemsSolved=INT)
        )
    ),
    "skills": _struct(
        matchedUser=_struct(
            tagProblemCounts=_struct(
                advanced=TAG_COUNTS_SCHEMA,
                intermediate=TAG_COUNTS_SCHEMA,
                fundamental=TAG_COUNTS_SCHEMA,
            )
        )
    ),
    "contest": _struct(
        userContestRanking=CONTEST_STANDING_SCHEMA,
        userContestRankingHistory=CONTEST_HISTORY_SCHEMA,
    ),
    "progress": _struct(userProfileUserQuestionProgressV2=PROGRESS_SCHEMA),
    "submissions": _struct(recentSubmissionList=SUBMISSIONS_SCHEMA),
    "accepted": _struct(recentAcSubmissionList=SUBMISSIONS_SCHEMA),
    "year_calendar": _struct(matchedUser=_struct(userCalendar=YEAR_CALENDAR_SCHEMA)),
    "problem": _struct(question=QUESTION_SCHEMA),
    "solution": _struct(question=_struct(solution=SOLUTION_SCHEMA)),
    "daily": _struct(
        activeDailyCodingChallengeQuestion=_struct(
            date=TEXT, link=TEXT, question=QUESTION_SCHEMA
        )
    ),
    "problems": _struct(
        problemsetQuestionList=_struct(total=INT, questions=LISTED_QUESTIONS_SCHEMA)
    ),
    "topic": _struct(topic=TOPIC_SCHEMA),
    "comments": _struct(topicComments=_struct(data=COMMENTS_SCHEMA)),
    "trending": _struct(
        cachedTrendingCategoryTopics=_struct_array(
            id=LONG, title=TEXT, post=POST_SCHEMA
        )
    ),
}


def get_field_type(kind: str, path: str) -> DataType:
    """Return the declared type at a dotted `path` in the payload schema for `kind`; '' returns the whole schema."""
    data_type = PAYLOAD_SCHEMAS[kind]
    for name in filter(None, path.split(".")):
        data_type = data_type[name].dataType
    return data_type


def declared_field(data: Column, data_type: StructType, kind: str, path: str) -> Column:
    """Extract `path` from a partial payload struct, filling in missing fields of the declared schema with null."""
    for name in path.split("."):
        if name not in data_type.names:
            return lit(None).cast(get_field_type(kind, path))
        data = data[name]
        data_type = data_type[name].dataType
    return _conform_to_schema(data, data_type, get_field_type(kind, path))


def _conform_to_schema(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type.simpleString() == target_type.simpleString() or not isinstance(
        target_type, (ArrayType, StructType)
    ):
        return value
    if isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda element: _conform_to_schema(
                element, source_type.elementType, target_type.elementType
            ),
        )

    def conform_field(field: StructField) -> Column:
        if field.name not in source_type.names:
            return lit(None).cast(field.dataType)
        return _conform_to_schema(
            value[field.name], source_type[field.name].dataType, field.dataType
        )

    return when(
        value.isNotNull(),
        struct(*(conform_field(field).alias(field.name) for field in target_type)),
    )
